-- uses: canonical_trades
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY chain, block_number, pool_address ORDER BY log_index, tx_hash) AS place
    FROM canonical_trades
)
SELECT chain, b.tx_hash, b.log_index, block_number, pool_address, b.trader, b.volume_quote_stable,
       a.trader AS outer_trader, a.tx_hash AS opening_tx_hash, c.tx_hash AS closing_tx_hash,
       a.volume_quote_stable AS opening_volume,
       (a.amount_bought / nullif(a.amount_sold, 0)) * (c.amount_bought / nullif(c.amount_sold, 0)) - 1
           AS round_trip_return
FROM placed AS a
JOIN (SELECT * REPLACE (place - 1 AS place) FROM placed) AS b USING (chain, block_number, pool_address, place)
JOIN (SELECT * REPLACE (place - 2 AS place) FROM placed) AS c USING (chain, block_number, pool_address, place)
WHERE [a.direction, b.direction, c.direction] IN (['0_to_1', '0_to_1', '1_to_0'], ['1_to_0', '1_to_0', '0_to_1'])
  AND a.trader = c.trader AND a.trader <> b.trader AND list_unique([a.tx_hash, b.tx_hash, c.tx_hash]) = 3
