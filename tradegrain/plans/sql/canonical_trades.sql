-- uses: flag_dust, flag_self_churn, flag_multi_swap, flag_block_bursts, flag_sandwich_legs, stage_blocks
SELECT chain, chain_id, protocol, pool_address, pool, block_number, NULL::TIMESTAMPTZ AS block_time,
       tx_hash, log_index, trader, token_sold, token_bought, amount_sold, amount_bought,
       amount_sold_raw, amount_bought_raw, price_token1_per_token0, volume_token0, volume_quote_stable,
       is_dust, is_self_churn, NOT (is_dust OR is_self_churn) AS is_clean, same_tx_swap_count, is_multi_swap_tx,
       same_block_pool_swap_count, same_block_pool_tx_count, is_same_block_pool_burst, is_potential_sandwich_leg,
       is_multi_swap_tx OR is_same_block_pool_burst OR is_potential_sandwich_leg OR is_self_churn
           AS is_orderflow_interesting,
       fee_recipient, token0_symbol, token1_symbol, direction, fee_tier
FROM stage_swaps
NATURAL JOIN price_trades
NATURAL JOIN flag_dust
NATURAL JOIN flag_self_churn
NATURAL JOIN flag_multi_swap
NATURAL JOIN flag_block_bursts
NATURAL JOIN flag_sandwich_legs
LEFT JOIN (SELECT chain, block_number, fee_recipient FROM stage_blocks) USING (chain, block_number)
