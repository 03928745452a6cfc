-- uses: trades_with_time
SELECT chain, pool_address, date_trunc('hour', utc_time) AT TIME ZONE 'UTC' AS hour_start, count(*) AS trades,
       first(price ORDER BY block_number, log_index, tx_hash) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY block_number, log_index, tx_hash) AS close_price,
       weighted_avg(price, weight) AS vwap, sum(weight) AS volume_token0
FROM (SELECT *, price_token1_per_token0 AS price, volume_token0 AS weight FROM trades_with_time)
WHERE is_clean AND price IS NOT NULL
GROUP BY ALL
