-- uses: canonical_trades
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY chain, block_number, pool_address ORDER BY log_index, tx_hash) AS place
    FROM canonical_trades
)
SELECT chain, block_number, pool_address, a.direction AS outer_direction,
       a.tx_hash AS first_tx_hash, a.log_index AS first_log_index, a.trader AS first_trader,
       a.volume_quote_stable AS first_volume,
       b.tx_hash AS middle_tx_hash, b.log_index AS middle_log_index, b.trader AS middle_trader,
       b.volume_quote_stable AS middle_volume,
       c.tx_hash AS last_tx_hash, c.log_index AS last_log_index, c.trader AS last_trader,
       c.volume_quote_stable AS last_volume,
       a.trader = c.trader AND a.trader <> b.trader AS same_outer_trader,
       list_unique([a.tx_hash, b.tx_hash, c.tx_hash])::INT AS tx_count
FROM placed AS a
JOIN (SELECT * REPLACE (place - 1 AS place) FROM placed) AS b USING (chain, block_number, pool_address, place)
JOIN (SELECT * REPLACE (place - 2 AS place) FROM placed) AS c USING (chain, block_number, pool_address, place)
WHERE [a.direction, b.direction, c.direction] IN (['0_to_1', '1_to_0', '0_to_1'], ['1_to_0', '0_to_1', '1_to_0'])
