-- uses: canonical_trades
SELECT chain, (row_number() OVER (PARTITION BY chain ORDER BY churn_trades DESC, trader))::INT AS trader_rank,
       * EXCLUDE (chain), churn_trades / trades AS churn_rate
FROM (
    SELECT chain, trader, count(*) FILTER (is_self_churn) AS churn_trades,
           count(DISTINCT tx_hash) FILTER (is_self_churn) AS churn_transactions, count(*) AS trades,
           coalesce(sum(volume_quote_stable) FILTER (is_self_churn), 0) AS churn_volume
    FROM canonical_trades
    GROUP BY ALL
)
WHERE churn_trades > 0
QUALIFY trader_rank <= 20
