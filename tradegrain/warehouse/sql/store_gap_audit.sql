-- uses: decode_swaps, highest_checkpoints
SELECT pool.chain, pool.pool_address, last_block,
       count(DISTINCT swap_key) AS covered_swaps, count(DISTINCT swap_key) FILTER (missing) AS missing_swaps,
       min(block_number) FILTER (missing) AS first_missing_block,
       max(block_number) FILTER (missing) AS last_missing_block
FROM pool_statuses AS pool
JOIN highest_checkpoints USING (pool_address)
LEFT JOIN (
    SELECT pool_address, block_number, log_index || ':' || tx_hash AS swap_key,
           NOT EXISTS (
               FROM raw_swaps AS stored
               WHERE stored.chain = logs.chain AND stored.tx_hash = logs.tx_hash AND stored.log_index = logs.log_index
           ) AS missing
    FROM decode_swaps AS logs
) AS covered ON covered.pool_address = pool.pool_address AND block_number <= last_block
WHERE status = 'active'
GROUP BY ALL
