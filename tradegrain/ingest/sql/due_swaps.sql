-- uses: decode_swaps, plan_block_ranges
SELECT decode_swaps.*, from_block, to_block
FROM decode_swaps
JOIN plan_block_ranges USING (pool_address)
WHERE status = 'due' AND block_number BETWEEN from_block AND to_block
