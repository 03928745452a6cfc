-- uses: volume_by_protocol
SELECT unnest(['trades', 'volume_by_protocol', 'orderflow_signals']) AS mart, chain, protocol,
       trade_count, clean_trade_count,
       coalesce(volume_quote_stable, 0) AS volume, coalesce(clean_volume_quote_stable, 0) AS clean_volume
FROM volume_by_protocol
