WITH export AS (
    SELECT *, '' AS chain, coalesce(block_number::VARCHAR, 'alone ' || row_id) AS block, coalesce(log_index, 1) AS place
    FROM trade_rows
)
SELECT count(*) AS trades,
       coalesce(round(count_if(COLUMNS('^is_(.*)')) * 1e4 / count(*)) / 1e4, 0) AS "\1_rate",
       coalesce(round(sum(volume), 4), 0) AS total_volume,
       coalesce(round(sum(volume) FILTER (is_clean), 4), 0) AS clean_volume,
       coalesce(round(sum(volume) FILTER (is_orderflow_interesting), 4), 0) AS interesting_volume,
       coalesce(round(sum(volume) FILTER (is_potential_sandwich_leg), 4), 0) AS sandwich_proxy_volume,
       coalesce(round(sum(volume) FILTER (is_orderflow_interesting) / nullif(sum(volume), 0), 4), 0)
           AS interesting_share_of_volume,
       coalesce(round(sum(volume) FILTER (is_clean) / nullif(sum(volume), 0), 4), 0) AS clean_share_of_volume
FROM ({export_labels})
