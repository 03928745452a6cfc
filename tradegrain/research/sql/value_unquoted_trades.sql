-- uses: canonical_trades, stage_swaps
WITH trades AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY block_number, log_index, tx_hash) AS place
    FROM canonical_trades
    JOIN (
        SELECT chain, tx_hash, log_index, quote_token,
               abs(amount1_raw::VARCHAR::DOUBLE) / 10 ** token1_decimals AS volume_token1
        FROM stage_swaps
    ) USING (chain, tx_hash, log_index)
), sources AS (
    SELECT chain, place, block_number, tx_hash, log_index,
           IF(quote_token = 'token1', token0_symbol, token1_symbol) AS token,
           IF(quote_token = 'token1', price_token1_per_token0, 1 / price_token1_per_token0) AS usd_price
    FROM trades
    WHERE is_clean AND direction IN ('0_to_1', '1_to_0')
      AND volume_quote_stable IS NOT NULL AND price_token1_per_token0 IS NOT NULL
), sides AS (
    SELECT chain, place, 0 AS side, token0_symbol AS token, volume_token0 AS amount FROM trades
    UNION ALL
    SELECT chain, place, 1, token1_symbol, volume_token1 FROM trades
), priced AS (
    SELECT sides.place, sides.token AS priced_token, usd_price, tx_hash AS source_tx_hash,
           log_index AS source_log_index, block_number AS source_block, usd_price * amount AS volume_usd
    FROM sides
    ASOF JOIN sources ON sides.chain = sources.chain AND sides.token = sources.token AND sides.place > sources.place
    WHERE amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sides.place ORDER BY sources.place DESC, side) = 1
)
SELECT chain, tx_hash, log_index, block_number, pool_address, priced_token, usd_price, source_tx_hash, source_log_index,
       block_number - source_block AS age_blocks, volume_usd
FROM trades
LEFT JOIN priced USING (place)
WHERE volume_quote_stable IS NULL
