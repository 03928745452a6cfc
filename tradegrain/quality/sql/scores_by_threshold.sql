-- The scorecard at each dust threshold, over a table `labelled` that the statement around this one provides.
SELECT * EXCLUDE (all_dollars, clean_dollars),
       coalesce(round(dust * 1e4 / nullif(trades, 0)) / 1e4, 0) AS dust_rate,
       coalesce(round(self_churn * 1e4 / nullif(trades, 0)) / 1e4, 0) AS self_churn_rate,
       coalesce(round(clean * 1e4 / nullif(trades, 0)) / 1e4, 0) AS clean_rate,
       coalesce(round(orderflow_interesting * 1e4 / nullif(trades, 0)) / 1e4, 0) AS interesting_rate,
       round(all_dollars, 6) AS total_volume, round(clean_dollars, 6) AS clean_volume,
       round(all_dollars - clean_dollars, 6) AS noisy_volume,
       coalesce(round((all_dollars - clean_dollars) / nullif(all_dollars, 0), 4), 0) AS noise_share_of_volume,
       noise_share_of_volume > 0.5 AS noise_caveat,
       count(DISTINCT clean_rate) OVER () = 1 AS flat_sweep_caveat
FROM (
    SELECT threshold AS dust_usdc_threshold, count(is_self_churn) AS trades, count(*) FILTER (dusty) AS dust,
           count(*) FILTER (is_self_churn) AS self_churn, count(*) FILTER (NOT dusty AND NOT is_self_churn) AS clean,
           count(*) FILTER (is_orderflow_interesting) AS orderflow_interesting,
           count(*) FILTER (is_potential_sandwich_leg) AS potential_sandwich_leg,
           coalesce(sum(volume), 0) AS all_dollars,
           coalesce(sum(volume) FILTER (NOT dusty AND NOT is_self_churn), 0) AS clean_dollars
    FROM (
        SELECT *, (stable AND volume < threshold OR sold < 1e-6 AND bought < 1e-6) IS TRUE AS dusty
        FROM (SELECT unnest([0.1, 0.5, 1, 5, 10])::DOUBLE AS threshold)
        LEFT JOIN labelled ON true
    )
    GROUP BY threshold
)
