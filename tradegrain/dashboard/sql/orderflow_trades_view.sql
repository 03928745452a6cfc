-- uses: canonical_trades
SELECT row_number() OVER (ORDER BY chain, t.block_number DESC, log_index, tx_hash) AS row_position,
       chain, protocol, pool, pool_address, t.block_number::VARCHAR AS block_number, tx_hash, log_index, trader,
       volume_quote_stable, price_token1_per_token0, fee_tier, is_clean, is_multi_swap_tx::INT AS multi_swap,
       is_same_block_pool_burst::INT AS burst, is_potential_sandwich_leg::INT AS sandwich_proxy,
       coalesce(fee_recipient, '') AS fee_recipient, direction
FROM canonical_trades AS t
WHERE is_orderflow_interesting
