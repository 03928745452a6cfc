-- uses: canonical_trades, timed_trades
SELECT t.* EXCLUDE (block_time), timed.block_time AT TIME ZONE 'UTC' AS utc_time
FROM canonical_trades AS t
JOIN timed_trades AS timed USING (chain, tx_hash, log_index)
WHERE timed.block_time IS NOT NULL
