SELECT chain, tx_hash, log_index, count(*) AS copies, count(DISTINCT block_number) AS block_count,
       min(block_number) AS min_block, max(block_number) AS kept_block,
       min(ingested_date) AS first_ingested_date, max(ingested_date) AS last_ingested_date,
       IF(block_count > 1, 'reorg', 'replay') AS kind
FROM raw_swaps
GROUP BY chain, tx_hash, log_index
HAVING copies > 1
