-- uses: canonical_trades
SELECT chain, pool_address, n AS trades, p AS clean_rate, dust_rate, self_churn_rate, interesting_rate,
       round(greatest((2 * n * p + 1.96 ** 2 - spread) / (2 * (n + 1.96 ** 2)), 0), 6) AS clean_ci_low,
       round(least((2 * n * p + 1.96 ** 2 + spread) / (2 * (n + 1.96 ** 2)), 1), 6) AS clean_ci_high,
       total_volume, coalesce(noisy_volume / nullif(total_volume, 0), 0) AS noise_share_of_volume,
       noise_share_of_volume > 0.5 AS noise_caveat
FROM (
    SELECT chain, pool_address, count(*) AS n, avg(is_clean::INT) AS p, avg(is_dust::INT) AS dust_rate,
           avg(is_self_churn::INT) AS self_churn_rate, avg(is_orderflow_interesting::INT) AS interesting_rate,
           1.96 * sqrt(1.96 ** 2 + 4 * n * p * (1 - p)) AS spread,
           coalesce(sum(volume_quote_stable), 0) AS total_volume,
           sum(volume_quote_stable) FILTER (NOT is_clean) AS noisy_volume
    FROM canonical_trades
    GROUP BY chain, pool_address
)
