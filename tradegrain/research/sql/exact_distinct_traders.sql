-- uses: canonical_trades
SELECT CASE grouping(chain, protocol) WHEN 0 THEN 'protocol' WHEN 1 THEN 'chain' ELSE 'all' END AS level,
       coalesce(t.chain, '*') AS chain, coalesce(t.protocol, '*') AS protocol, count(*) AS trades,
       count(DISTINCT trader) AS traders, count(DISTINCT trader) FILTER (is_clean) AS clean_traders,
       count(DISTINCT (t.chain, tx_hash)) AS transactions
FROM canonical_trades AS t
GROUP BY ROLLUP (t.chain, t.protocol)
