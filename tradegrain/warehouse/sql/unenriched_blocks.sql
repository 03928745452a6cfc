-- uses: decode_block_headers
SELECT chain, block_number, count(*) AS swap_rows, min(ingested_date) AS first_ingested_date,
       count(header_id) > 0 AS header_landed
FROM raw_swaps
ANTI JOIN raw_blocks USING (chain, block_number)
LEFT JOIN decode_block_headers USING (chain, block_number)
GROUP BY ALL
