-- uses: swap_words
SELECT log_id,
       CASE WHEN signed[1] > 0::BIGNUM AND signed[2] < 0::BIGNUM THEN '0_to_1'
            WHEN signed[2] > 0::BIGNUM AND signed[1] < 0::BIGNUM THEN '1_to_0' ELSE 'unknown' END AS direction,
       signed[1]::VARCHAR AS amount0_raw, signed[2]::VARCHAR AS amount1_raw,
       ltrim(IF(direction = '1_to_0', amount1_raw, amount0_raw), '-') AS amount_sold_raw,
       ltrim(IF(direction = '1_to_0', amount0_raw, amount1_raw), '-') AS amount_bought_raw
FROM swap_words
WHERE protocol <> 'uniswap_v2'
