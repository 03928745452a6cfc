-- uses: labelled_trade_rows
SELECT row_id, COLUMNS('^(is|same)_') FROM labelled_trade_rows
