-- uses: due_swaps
SELECT chain, pool_address, chunk_no, chunk_from, least(chunk_from + 9, to_block) AS chunk_to,
       count(*) AS events, min(block_number) AS min_block, max(block_number) AS max_block
FROM (SELECT *, (block_number - from_block) // 10 AS chunk_no, from_block + 10 * chunk_no AS chunk_from FROM due_swaps)
GROUP BY ALL
