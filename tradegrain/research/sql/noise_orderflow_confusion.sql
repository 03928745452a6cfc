-- uses: canonical_trades
SELECT chain,
       count(*) FILTER (is_clean AND NOT is_orderflow_interesting) AS tn,
       count(*) FILTER (NOT is_clean AND NOT is_orderflow_interesting) AS fp,
       count(*) FILTER (is_clean AND is_orderflow_interesting) AS fn,
       count(*) FILTER (NOT is_clean AND is_orderflow_interesting) AS tp,
       fp + fn AS disagreement_count,
       round((tp + tn) * 1e4 / count(*)) / 1e4 AS accuracy,
       coalesce(round(tp * 1e4 / nullif(tp + fp, 0)) / 1e4, 0) AS "precision",
       coalesce(round(tp * 1e4 / nullif(tp + fn, 0)) / 1e4, 0) AS recall,
       coalesce(round(2 * tp * 1e4 / nullif(2 * tp + fp + fn, 0)) / 1e4, 0) AS f1,
       round((fp + fn) * 1e4 / count(*)) / 1e4 AS disagreement_rate,
       coalesce(sum(volume_quote_stable) FILTER (is_clean AND is_orderflow_interesting), 0) AS missed_volume
FROM canonical_trades
GROUP BY chain
