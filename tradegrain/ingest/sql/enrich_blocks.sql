-- uses: decode_block_headers, known_chains
SELECT chain, chain_id, block_number, fee_recipient, block_hash, block_timestamp
FROM decode_block_headers
JOIN known_chains USING (chain)
SEMI JOIN raw_swaps USING (chain, block_number)
