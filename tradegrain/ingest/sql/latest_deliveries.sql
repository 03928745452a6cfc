-- uses: decode_swaps
SELECT *, count(*) OVER swap AS deliveries
FROM decode_swaps
WINDOW swap AS (PARTITION BY chain, tx_hash, log_index)
QUALIFY row_number() OVER (swap ORDER BY block_number DESC, log_id DESC) = 1
