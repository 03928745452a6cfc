-- uses: canonical_trades
WITH export AS (
    SELECT *, tx_hash AS row_id, block_number AS block, log_index AS place, true AS quote_is_stable
    FROM canonical_trades
), relabelled AS (
    SELECT chain, tx_hash, place AS log_index, COLUMNS('^is_') FROM ({export_labels})
)
SELECT chain, tx_hash, log_index, flag, warehouse_value, rubric_value
FROM (UNPIVOT canonical_trades ON COLUMNS('^is_') INTO NAME flag VALUE warehouse_value)
JOIN (UNPIVOT relabelled ON COLUMNS('^is_') INTO NAME flag VALUE rubric_value) USING (chain, tx_hash, log_index, flag)
WHERE warehouse_value <> rubric_value
