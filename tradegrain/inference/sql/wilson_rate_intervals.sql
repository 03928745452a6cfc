-- uses: canonical_trades
SELECT test_name, successes, n, round(successes * 1e6 / n) / 1e6 AS estimate,
       round(greatest((2 * successes + 1.96 ** 2 - spread) / (2 * (n + 1.96 ** 2)), 0), 6) AS ci_low,
       round(least((2 * successes + 1.96 ** 2 + spread) / (2 * (n + 1.96 ** 2)), 1), 6) AS ci_high
FROM (
    SELECT test_name, count(*) FILTER (flag) AS successes, count(*) AS n,
           1.96 * sqrt(1.96 ** 2 + 4 * successes * (1 - successes / n)) AS spread
    FROM (
        UNPIVOT canonical_trades
        ON is_clean AS wilson_clean_rate, is_orderflow_interesting AS wilson_interesting_rate,
           is_dust AS wilson_dust_rate
        INTO NAME test_name VALUE flag
    )
    GROUP BY test_name
)
