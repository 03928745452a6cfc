-- uses: trades_view, orderflow_trades_view
SELECT page, row_position, chain, protocol, pool, block_number, tx_hash, log_index, trader, direction,
       volume_quote_stable, is_clean, fee_recipient
FROM (
    SELECT 'trades' AS page, * FROM trades_view WHERE row_position <= 25
    UNION ALL BY NAME
    SELECT 'orderflow' AS page, * FROM orderflow_trades_view WHERE row_position <= 30
)
