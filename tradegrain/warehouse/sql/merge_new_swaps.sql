-- uses: stage_swaps, latest_deliveries
SELECT * EXCLUDE (is_new),
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER swap = 2 THEN 'replaced' ELSE 'inserted' END AS action
FROM (
    SELECT chain, tx_hash, log_index, block_number, pool_address, trader, direction,
           amount_sold_raw, amount_bought_raw, false AS is_new
    FROM stage_swaps
    UNION ALL
    SELECT chain, tx_hash, log_index, block_number, pool_address, trader, direction,
           TRY_CAST(amount_sold_raw AS DECIMAL(38, 0)), TRY_CAST(amount_bought_raw AS DECIMAL(38, 0)), true
    FROM latest_deliveries
)
WINDOW swap AS (PARTITION BY chain, tx_hash, log_index)
QUALIFY row_number() OVER (swap ORDER BY block_number DESC, is_new DESC) = 1
