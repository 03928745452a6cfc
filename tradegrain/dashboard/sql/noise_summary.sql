-- uses: volume_by_protocol, orderflow_signals
SELECT chain, protocol, v.trade_count AS trades, clean_trade_count AS clean_trades,
       dust_trade_count AS dust_trades, self_churn_trade_count AS self_churn_trades,
       total_volume_quote_stable AS volume_stable, s.clean_volume_quote_stable AS clean_volume_stable,
       (row_number() OVER (ORDER BY v.clean_volume_quote_stable DESC NULLS LAST, chain, protocol))::INT
           AS clean_volume_rank,
       (row_number() OVER (ORDER BY interesting_volume_quote_stable DESC, chain, protocol))::INT
           AS interesting_volume_rank
FROM volume_by_protocol AS v
JOIN orderflow_signals AS s USING (chain, protocol)
