-- uses: trades_with_time
SELECT chain, pool_address, utc_time::DATE AS trade_date, count(*) AS trades,
       count(*) FILTER (is_clean) AS clean_trades, count(DISTINCT trader) AS traders,
       coalesce(sum(volume_quote_stable), 0) AS volume,
       coalesce(sum(volume_quote_stable) FILTER (is_clean), 0) AS clean_volume,
       coalesce(sum(volume_quote_stable) FILTER (is_orderflow_interesting), 0) AS interesting_volume
FROM trades_with_time
GROUP BY ALL
