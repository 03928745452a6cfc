-- uses: canonical_trades
SELECT chain, tx_hash, count(*) AS swaps, count(DISTINCT pool_address) AS pool_count,
       string_agg(pool_address, '>' ORDER BY log_index) AS route,
       first(token_sold ORDER BY log_index) AS token_in, last(token_bought ORDER BY log_index) AS token_out,
       list(token_sold ORDER BY log_index)[2:] = list(token_bought ORDER BY log_index)[:-2] AS is_chained,
       is_chained AND token_in = token_out AS is_cycle, bool_or(is_self_churn) AS has_self_churn,
       sum(volume_quote_stable) AS gross_volume, max(volume_quote_stable) AS max_leg_volume
FROM canonical_trades
GROUP BY chain, tx_hash
HAVING swaps > 1
