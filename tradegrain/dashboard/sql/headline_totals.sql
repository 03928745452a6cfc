-- uses: canonical_trades
SELECT count(*) AS trades, count(*) FILTER (is_clean) AS clean_trades, count(*) FILTER (is_dust) AS dust_trades,
       count(*) FILTER (is_self_churn) AS self_churn_trades,
       count(*) FILTER (is_orderflow_interesting) AS interesting_trades,
       count(*) FILTER (is_potential_sandwich_leg) AS sandwich_proxy_trades,
       sum(volume_quote_stable) AS volume_stable, sum(volume_quote_stable) FILTER (is_clean) AS clean_volume_stable,
       coalesce(sum(volume_quote_stable) FILTER (is_orderflow_interesting), 0) AS interesting_volume
FROM canonical_trades
