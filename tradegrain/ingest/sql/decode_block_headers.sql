SELECT *
FROM (
    SELECT chain, TRY_CAST(number_hex AS BIGINT) AS block_number, header_id,
           lower(IF(fee_recipient <> '', fee_recipient, miner)) AS fee_recipient, block_hash,
           IF(regexp_full_match(timestamp_hex, '0x[0-9a-fA-F]{1,15}'), TRY_CAST(timestamp_hex AS BIGINT), NULL)
               AS block_timestamp
    FROM block_headers
    WHERE regexp_full_match(number_hex, '0x[0-9a-fA-F]{1,15}')
)
QUALIFY row_number() OVER (
    PARTITION BY chain, block_number ORDER BY block_timestamp DESC NULLS LAST, header_id DESC
) = 1
