-- uses: warehouse_scores
SELECT * EXCLUDE (dust_usdc_threshold) FROM warehouse_scores WHERE dust_usdc_threshold = 1
