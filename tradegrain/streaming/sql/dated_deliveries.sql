-- uses: decode_swaps
SELECT decode_swaps.*, (fetched_at AT TIME ZONE 'UTC')::DATE AS landed_date
FROM decode_swaps
JOIN raw_logs USING (log_id)
