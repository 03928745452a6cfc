-- uses: canonical_trades
SELECT least(place, 5)::INT AS recipient_rank, IF(place < 5, recipient, 'other') AS recipient_group,
       sum(total)::BIGINT AS trades, sum(flagged)::BIGINT AS interesting_trades,
       sum(total - flagged)::BIGINT AS other_trades
FROM (
    SELECT coalesce(fee_recipient, 'unknown') AS recipient, count(*) AS total,
           count(*) FILTER (is_orderflow_interesting) AS flagged,
           row_number() OVER (ORDER BY total DESC, recipient) AS place
    FROM canonical_trades
    GROUP BY recipient
)
GROUP BY ALL
