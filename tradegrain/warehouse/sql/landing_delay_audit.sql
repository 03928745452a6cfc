-- uses: decode_swaps, decode_block_headers
SELECT chain, DATE '1970-01-01' + (block_timestamp // 86400)::INT AS block_date, count(*) AS swaps,
       count(*) FILTER (delay > 3600) AS late_swaps, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT chain, tx_hash, log_index, block_number, block_timestamp,
           min(floor(epoch(fetched_at))::BIGINT - block_timestamp) AS delay
    FROM (FROM decode_swaps QUALIFY block_number = max(block_number) OVER (PARTITION BY chain, tx_hash, log_index))
    JOIN (SELECT log_id, fetched_at FROM raw_logs) USING (log_id)
    JOIN decode_block_headers USING (chain, block_number)
    WHERE block_timestamp <= 253402300799
    GROUP BY ALL
)
GROUP BY ALL
