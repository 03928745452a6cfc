-- uses: stage_blocks, decode_block_headers
SELECT *
FROM (
    SELECT chain, block_number, fee_recipient, block_hash, block_timestamp, 'stored' AS origin FROM stage_blocks
    UNION ALL
    SELECT chain, block_number, fee_recipient, block_hash, block_timestamp, 'header' FROM decode_block_headers
)
QUALIFY row_number() OVER (
    PARTITION BY chain, block_number ORDER BY block_timestamp DESC NULLS LAST, origin = 'header' DESC
) = 1
