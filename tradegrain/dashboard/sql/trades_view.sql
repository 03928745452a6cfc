-- uses: canonical_trades
SELECT row_number() OVER (ORDER BY chain, t.block_number DESC, log_index DESC, tx_hash) AS row_position,
       chain, chain_id, protocol, pool, pool_address, t.block_number::VARCHAR AS block_number, tx_hash, log_index,
       trader, COLUMNS('^(token|amount)_'), coalesce(price_token1_per_token0, 0) AS price_token1_per_token0,
       COLUMNS('^(volume|is)_'), coalesce(fee_recipient, '') AS fee_recipient, direction, fee_tier
FROM canonical_trades AS t
