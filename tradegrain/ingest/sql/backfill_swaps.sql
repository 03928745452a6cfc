-- uses: due_swaps
SELECT chain, pool_address, protocol, status, from_block, to_block, chunks,
       coalesce(events, 0) AS events, min_block, max_block,
       IF(status = 'due', to_block, checkpoint_block) AS last_block
FROM plan_block_ranges
LEFT JOIN (
    SELECT pool_address, count(*) AS events, min(block_number) AS min_block, max(block_number) AS max_block
    FROM due_swaps
    GROUP BY ALL
) USING (pool_address)
