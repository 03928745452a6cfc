SELECT chain, chain_id, block_number, lower(fee_recipient) AS fee_recipient, block_hash, block_timestamp
FROM raw_blocks
QUALIFY row_number() OVER (
    PARTITION BY chain, block_number
    ORDER BY block_timestamp DESC NULLS LAST, lower(fee_recipient) DESC NULLS LAST,
             block_hash DESC NULLS LAST, chain_id DESC
) = 1
