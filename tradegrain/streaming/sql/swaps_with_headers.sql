-- uses: decode_swaps, decode_block_headers
SELECT log_id, chain, block_number, tx_hash, log_index, header_id, fee_recipient, block_timestamp
FROM decode_swaps
LEFT JOIN decode_block_headers USING (chain, block_number)
