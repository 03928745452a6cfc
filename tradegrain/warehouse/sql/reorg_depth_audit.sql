-- uses: known_chains
SELECT chain, confirmations, count(moved) AS swaps, count(*) FILTER (moved > 0) AS remined_swaps,
       avg((moved > 0)::INT) AS remined_share,
       avg(moved) FILTER (moved > 0) AS mean_blocks_moved, max(moved) FILTER (moved > 0) AS max_blocks_moved
FROM (SELECT chain, max(block_number) - min(block_number) AS moved FROM raw_swaps GROUP BY chain, tx_hash, log_index)
FULL JOIN known_chains USING (chain)
GROUP BY ALL
