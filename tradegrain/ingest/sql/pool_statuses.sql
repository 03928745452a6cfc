-- uses: known_chains
SELECT *, lower(address) AS pool_address,
       CASE
           WHEN pool_name || chain || protocol || address || token0_symbol || token1_symbol || token0_decimals
                || token1_decimals || token0_address || token1_address IS NULL THEN 'missing_field'
           WHEN chain_id IS NULL THEN 'unknown_chain'
           WHEN protocol NOT IN ('uniswap_v2', 'uniswap_v3', 'camelot_v3', 'aerodrome_slipstream', 'pharaoh_v3')
               THEN 'unsupported_protocol'
           WHEN least(token0_decimals, token1_decimals) < 0 OR greatest(token0_decimals, token1_decimals) > 18
               THEN 'bad_decimals'
           WHEN count(*) OVER (PARTITION BY lower(address)) > 1 THEN 'duplicate_address'
           WHEN enabled IS FALSE THEN 'disabled'
           ELSE 'active'
       END AS status
FROM (SELECT DISTINCT * FROM pools)
LEFT JOIN known_chains USING (chain)
