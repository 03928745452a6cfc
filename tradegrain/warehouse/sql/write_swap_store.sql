SELECT chain, lower(pool_address) AS pool, ingested_date, count(*) AS row_count,
       count(DISTINCT (tx_hash, log_index)) AS swap_count,
       min(block_number) AS min_block, max(block_number) AS max_block
FROM raw_swaps
GROUP BY ALL
