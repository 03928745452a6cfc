SELECT chain, chain_id, protocol, lower(pool_address) AS pool_address, block_number, log_index, tx_hash,
       lower(trader) AS trader, lower(sender) AS sender, token0_symbol, token1_symbol,
       token0_decimals::INT AS token0_decimals, token1_decimals::INT AS token1_decimals,
       TRY_CAST(COLUMNS('^amount[01]_raw$') AS DECIMAL(38, 0)), token_sold, token_bought,
       TRY_CAST(COLUMNS('^amount_(sold|bought)_raw$') AS DECIMAL(38, 0)),
       sold_decimals::INT AS sold_decimals, bought_decimals::INT AS bought_decimals,
       direction, quote_token, quote_is_stable, TRY_CAST(fee_tier AS INT) AS fee_tier
FROM raw_swaps
QUALIFY row_number() OVER (PARTITION BY chain, tx_hash, log_index ORDER BY block_number DESC, ingested_date DESC) = 1
