-- uses: stage_swaps
SELECT chain, tx_hash, log_index, swaps_in_tx_pool, distinct_directions,
       distinct_directions > 1 AND direction IN ('0_to_1', '1_to_0') AS is_self_churn
FROM stage_swaps
JOIN (
    SELECT chain, tx_hash, pool_address, trader,
           count(*) AS swaps_in_tx_pool, count(DISTINCT direction) AS distinct_directions
    FROM stage_swaps
    GROUP BY ALL
) USING (chain, tx_hash, pool_address, trader)
