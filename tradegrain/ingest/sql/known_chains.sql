SELECT chain, chain_id, IF(confirmations <> 0, confirmations, 12) AS confirmations
FROM (SELECT DISTINCT * FROM chains)
QUALIFY count(*) OVER (PARTITION BY chain) = 1
