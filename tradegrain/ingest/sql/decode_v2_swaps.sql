-- uses: swap_words
SELECT log_id, direction, amounts[1]::VARCHAR AS amount0_raw, amounts[2]::VARCHAR AS amount1_raw,
       amounts[3]::VARCHAR AS amount_sold_raw, amounts[4]::VARCHAR AS amount_bought_raw
FROM (
    SELECT log_id, unsigned[1] AS in0, unsigned[2] AS in1, unsigned[3] AS out0, unsigned[4] AS out1, 0::BIGNUM AS zero,
           CASE WHEN in0 > zero AND out1 > zero THEN '0_to_1' WHEN in1 > zero AND out0 > zero THEN '1_to_0'
                ELSE 'unknown' END AS direction,
           CASE direction
               WHEN '0_to_1' THEN [-in0, out1, in0, out1]
               WHEN '1_to_0' THEN [out0, -in1, in1, out0]
               ELSE [out0 - in0, out1 - in1, IF(in0 = zero, in1, in0), IF(out0 = zero, out1, out0)]
           END AS amounts
    FROM swap_words
    WHERE protocol = 'uniswap_v2'
)
