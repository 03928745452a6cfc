-- uses: canonical_trades
SELECT chain, is_dust, is_self_churn, is_multi_swap_tx, is_same_block_pool_burst, is_potential_sandwich_leg,
       count(*) AS trades, coalesce(sum(volume_quote_stable), 0) AS volume,
       count(*) / any_value(chain_trades) AS trade_share,
       coalesce(sum(volume_quote_stable), 0) / nullif(any_value(chain_volume), 0) AS volume_share
FROM canonical_trades
JOIN (
    SELECT chain, count(*) AS chain_trades, sum(volume_quote_stable) AS chain_volume FROM canonical_trades GROUP BY ALL
) USING (chain)
GROUP BY ALL
