-- uses: volume_by_protocol, orderflow_signals
WITH keyed AS (
    SELECT model, chain, tx_hash, log_index, protocol,
           row_number() OVER (PARTITION BY model, chain, tx_hash, log_index) AS occurrence
    FROM (
        SELECT 'stage_swaps' AS model, chain, tx_hash, log_index, protocol FROM stage_swaps
        UNION ALL
        SELECT 'canonical_trades', chain, tx_hash, log_index, protocol FROM canonical_trades
    )
), counted AS (
    SELECT model, count(occurrence) AS rows_checked,
           rows_checked - count(chain) AS "not_null:chain",
           rows_checked - count(tx_hash) AS "not_null:tx_hash",
           rows_checked - count(log_index) AS "not_null:log_index",
           count(*) FILTER (
               protocol NOT IN ('uniswap_v2', 'uniswap_v3', 'camelot_v3', 'aerodrome_slipstream', 'pharaoh_v3')
           ) AS "accepted_values:protocol",
           count(*) FILTER (occurrence = 2) AS "unique:grain"
    FROM (VALUES ('stage_swaps'), ('canonical_trades')) AS models(model)
    LEFT JOIN keyed USING (model)
    GROUP BY model
    UNION ALL BY NAME
    SELECT 'canonical_trades' AS model, count(*) AS rows_checked,
           count(*) - count(is_clean) AS "not_null:is_clean",
           count(*) - count(is_orderflow_interesting) AS "not_null:is_orderflow_interesting",
           count(*) - count(is_potential_sandwich_leg) AS "not_null:is_potential_sandwich_leg"
    FROM canonical_trades
    UNION ALL BY NAME
    SELECT 'volume_by_protocol' AS model, count(*) AS rows_checked,
           count(*) - count(trade_count) AS "not_null:trade_count"
    FROM volume_by_protocol
    UNION ALL BY NAME
    SELECT 'orderflow_signals' AS model, count(*) AS rows_checked,
           count(*) - count(trade_count) AS "not_null:trade_count",
           count(*) - count(interesting_trade_rate) AS "not_null:interesting_trade_rate"
    FROM orderflow_signals
)
SELECT model, check_name, rows_checked, failures, failures = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(':') INTO NAME check_name VALUE failures)
