-- uses: decode_swaps
SELECT swaps.chain, pool_address, block_number, log_index,
       IF('1' IN bits[3][:96], NULL, unsigned[3]::VARCHAR) AS sqrt_price_x96,
       IF('1' IN bits[4][:128], NULL, unsigned[4]::VARCHAR) AS liquidity,
       IF(TRY_CAST(signed[5]::VARCHAR AS INT) BETWEEN -8388608 AND 8388607, TRY_CAST(signed[5]::VARCHAR AS INT), NULL)
           AS tick
FROM decode_swaps AS swaps
JOIN swap_words USING (log_id)
WHERE swaps.protocol <> 'uniswap_v2'
QUALIFY row_number() OVER (
    PARTITION BY swaps.chain, pool_address, block_number ORDER BY log_index DESC, log_id DESC
) = 1
