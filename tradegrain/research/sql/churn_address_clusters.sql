-- uses: flag_self_churn
WITH RECURSIVE churn AS (
    SELECT chain, sender, trader FROM stage_swaps NATURAL JOIN flag_self_churn WHERE is_self_churn
), links AS (
    SELECT chain, sender AS address, trader AS neighbour FROM churn UNION SELECT chain, trader, sender FROM churn
), reached AS (
    SELECT chain, address, address AS origin FROM links
    UNION
    SELECT chain, neighbour, origin FROM reached JOIN links USING (chain, address) WHERE origin < neighbour
), members AS (
    SELECT chain, address, min(origin) AS cluster_id FROM reached GROUP BY ALL
)
SELECT chain, address, cluster_id, count(*) OVER same_cluster AS cluster_size,
       (sum(received) OVER same_cluster)::BIGINT AS cluster_trades
FROM members
LEFT JOIN (SELECT chain, trader AS address, count(*) AS received FROM churn GROUP BY ALL) USING (chain, address)
WINDOW same_cluster AS (PARTITION BY chain, cluster_id)
