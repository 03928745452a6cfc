-- uses: canonical_trades
SELECT chain, protocol, count(*) AS trade_count,
       count_if(is_multi_swap_tx)::BIGINT AS multi_swap_trades,
       count_if(is_same_block_pool_burst)::BIGINT AS burst_trades,
       count_if(is_potential_sandwich_leg)::BIGINT AS sandwich_proxy_trades,
       count_if(is_orderflow_interesting)::BIGINT AS interesting_trades,
       count_if(is_clean)::BIGINT AS clean_trades,
       sum(dollars) AS total_volume_quote_stable,
       sum(dollars * is_clean::INT) AS clean_volume_quote_stable,
       sum(dollars * is_orderflow_interesting::INT) AS interesting_volume_quote_stable,
       round(interesting_trades * 1e4 / trade_count) / 1e4 AS interesting_trade_rate,
       round(interesting_volume_quote_stable / nullif(total_volume_quote_stable, 0), 4) AS interesting_volume_share
FROM (SELECT *, coalesce(volume_quote_stable, 0) AS dollars FROM canonical_trades)
GROUP BY chain, protocol
