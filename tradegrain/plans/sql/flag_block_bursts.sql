-- uses: stage_swaps
SELECT chain, tx_hash, log_index, block_number, pool_address,
       swaps AS same_block_pool_swap_count, transactions AS same_block_pool_tx_count,
       transactions > 1 AS is_same_block_pool_burst
FROM stage_swaps
JOIN (
    SELECT chain, block_number, pool_address, count(*) AS swaps, count(DISTINCT tx_hash) AS transactions
    FROM stage_swaps
    GROUP BY ALL
) USING (chain, block_number, pool_address)
