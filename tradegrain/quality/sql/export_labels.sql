-- The rules for exports, over a table `export` that the statement around this one provides.
SELECT *,
       (stable AND volume < 1 OR sold < 1e-6 AND bought < 1e-6) IS TRUE AS is_dust,
       count(*) OVER peers AS peer_count,
       count(DISTINCT nullif(letter, '-')) OVER peers = 2 AS has_reverse_peer,
       letter <> '-' AND has_reverse_peer AS is_self_churn,
       NOT (is_dust OR is_self_churn) AS is_clean,
       count(*) OVER (PARTITION BY chain, tx_hash) AS same_tx_swap_count,
       same_tx_swap_count > 1 AS is_multi_swap_tx,
       count(*) OVER pool_block AS same_block_pool_swap_count,
       count(DISTINCT tx_hash) OVER pool_block AS same_block_pool_tx_count,
       same_block_pool_tx_count > 1 AS is_same_block_pool_burst,
       block IS NOT NULL AND regexp_matches(
           string_agg(letter, '') OVER (pool_block ORDER BY place, row_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING),
           'ABA|BAB'
       ) AS is_potential_sandwich_leg,
       true IN (is_self_churn, is_multi_swap_tx, is_same_block_pool_burst, is_potential_sandwich_leg)
           AS is_orderflow_interesting
FROM (
    SELECT chain, row_id, tx_hash, pool_address, trader, block, place,
           IF(isfinite(amount_sold), amount_sold, 0) AS sold, IF(isfinite(amount_bought), amount_bought, 0) AS bought,
           IF(isfinite(volume_quote_stable), volume_quote_stable, NULL) AS volume,
           quote_is_stable IS NOT FALSE AS stable,
           CASE direction WHEN '0_to_1' THEN 'A' WHEN '1_to_0' THEN 'B' ELSE '-' END AS letter
    FROM export
)
WINDOW peers AS (PARTITION BY chain, tx_hash, pool_address, trader),
       pool_block AS (PARTITION BY chain, block, pool_address)
