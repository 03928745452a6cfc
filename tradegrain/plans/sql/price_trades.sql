-- uses: stage_swaps
SELECT chain, tx_hash, log_index, token0_symbol || '/' || token1_symbol AS pool, amount_sold, amount_bought,
       IF(a0 > 0 AND a1 > 0, a1 / a0, NULL) AS price_token1_per_token0,
       a0 AS volume_token0,
       IF(quote_is_stable, CASE quote_token WHEN 'token0' THEN a0 WHEN 'token1' THEN a1 END, NULL)
           AS volume_quote_stable
FROM (
    -- Going through text gives the nearest double, which a direct cast of a wide decimal does not.
    SELECT *,
           amount_sold_raw::VARCHAR::DOUBLE / 10 ** sold_decimals AS amount_sold,
           amount_bought_raw::VARCHAR::DOUBLE / 10 ** bought_decimals AS amount_bought,
           abs(amount0_raw::VARCHAR::DOUBLE) / 10 ** token0_decimals AS a0,
           abs(amount1_raw::VARCHAR::DOUBLE) / 10 ** token1_decimals AS a1
    FROM stage_swaps
)
