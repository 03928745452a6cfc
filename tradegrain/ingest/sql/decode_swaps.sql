-- uses: decode_v2_swaps, decode_v3_swaps
SELECT log_id, logs.chain, chain_id, protocol, pool_address,
       TRY_CAST(block_number_hex AS BIGINT) AS block_number, TRY_CAST(log_index_hex AS BIGINT) AS log_index,
       transaction_hash AS tx_hash,
       '0x' || lower(right(topics[3], 40)) AS trader, '0x' || lower(right(topics[2], 40)) AS sender,
       token0_symbol, token1_symbol, token0_decimals, token1_decimals, amount0_raw, amount1_raw,
       IF(direction = '1_to_0', token1_symbol, token0_symbol) AS token_sold,
       IF(direction = '1_to_0', token0_symbol, token1_symbol) AS token_bought,
       amount_sold_raw, amount_bought_raw,
       IF(direction = '1_to_0', token1_decimals, token0_decimals) AS sold_decimals,
       IF(direction = '1_to_0', token0_decimals, token1_decimals) AS bought_decimals,
       direction, coalesce(quote_token, 'token0') AS quote_token, quote_is_stable IS NOT FALSE AS quote_is_stable,
       fee_tier
FROM (FROM decode_v2_swaps UNION ALL FROM decode_v3_swaps)
JOIN raw_logs AS logs USING (log_id)
JOIN pool_statuses AS pool ON pool.status = 'active' AND pool.pool_address = lower(logs.address)
