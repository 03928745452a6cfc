-- uses: canonical_trades
SELECT *, interesting_trades / trades AS interesting_rate,
       interesting_trades / nullif(sum(interesting_trades) OVER whole_chain, 0) AS share_of_interesting,
       share_of_interesting / (trades / sum(trades) OVER whole_chain) AS lift
FROM (
    SELECT chain, coalesce(fee_recipient, 'unknown') AS fee_recipient, count(DISTINCT block_number) AS blocks,
           count(*) AS trades, count(*) FILTER (is_orderflow_interesting) AS interesting_trades,
           count(*) FILTER (is_potential_sandwich_leg) AS sandwich_proxy_trades,
           coalesce(sum(volume_quote_stable) FILTER (is_orderflow_interesting), 0) AS interesting_volume
    FROM canonical_trades
    GROUP BY ALL
)
WINDOW whole_chain AS (PARTITION BY chain)
