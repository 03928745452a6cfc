-- uses: warehouse_scores
SELECT dust_usdc_threshold, clean_rate, dust_rate, clean_volume AS clean_volume_quote_stable, noise_share_of_volume
FROM warehouse_scores
