-- uses: canonical_trades
SELECT chain, protocol, count(*) AS trade_count, count_if(is_clean)::BIGINT AS clean_trade_count,
       count_if(is_dust)::BIGINT AS dust_trade_count, count_if(is_self_churn)::BIGINT AS self_churn_trade_count,
       sum(t.volume_quote_stable) AS volume_quote_stable,
       sum(IF(is_clean, t.volume_quote_stable, NULL)) AS clean_volume_quote_stable,
       min(block_number) AS min_block, max(block_number) AS max_block
FROM canonical_trades AS t
GROUP BY ALL
