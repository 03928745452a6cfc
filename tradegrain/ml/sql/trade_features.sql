-- uses: labelled_trade_rows
SELECT row_id, sold AS amount_sold, bought AS amount_bought, coalesce(volume, 0) AS volume_quote_stable,
       ln(1 + greatest(volume, 0)) AS log1p_volume, least(sold, bought) AS min_amount, stable::INT AS quote_is_stable,
       (letter = 'A')::INT AS dir_0_to_1, (letter = 'B')::INT AS dir_1_to_0,
       peer_count, has_reverse_peer::INT AS has_reverse_peer, COLUMNS('^same_'),
       (NOT t.is_clean)::INT AS is_noisy, is_orderflow_interesting::INT AS is_orderflow_interesting,
       is_clean::INT AS is_clean, is_dust::INT AS is_dust, is_self_churn::INT AS is_self_churn
FROM labelled_trade_rows AS t
