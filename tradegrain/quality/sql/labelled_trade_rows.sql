WITH export AS (SELECT *, '' AS chain, block_number AS block, coalesce(log_index, 0) AS place FROM trade_rows)
{export_labels}
