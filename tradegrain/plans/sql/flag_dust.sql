-- uses: price_trades
SELECT chain, tx_hash, log_index,
       (volume_quote_stable < 1) IS TRUE AS below_stable_limit,
       (amount_sold < 1e-6 AND amount_bought < 1e-6) IS TRUE AS below_token_limit,
       below_stable_limit OR below_token_limit AS is_dust
FROM price_trades
