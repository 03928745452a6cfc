SELECT *, count(*) OVER (PARTITION BY chain, tx_hash) AS same_tx_swap_count,
       same_tx_swap_count > 1 AS is_multi_swap_tx
FROM (SELECT DISTINCT chain, tx_hash, log_index FROM raw_swaps)
