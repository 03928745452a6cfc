-- uses: stage_swaps, stage_blocks
SELECT chain, tx_hash, log_index, block_number, blocks.chain_id IS NOT NULL AS has_block,
       to_timestamp(IF(block_timestamp BETWEEN 0 AND 253402300799, block_timestamp, NULL)) AS block_time,
       block_hash, fee_recipient
FROM stage_swaps
LEFT JOIN stage_blocks AS blocks USING (chain, block_number)
