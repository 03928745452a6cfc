-- uses: canonical_trades
WITH labelled AS (
    SELECT *, amount_sold AS sold, amount_bought AS bought, volume_quote_stable AS volume, true AS stable
    FROM canonical_trades
)
{scores_by_threshold}
