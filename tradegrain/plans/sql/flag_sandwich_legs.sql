-- uses: stage_swaps
-- Any three letters in a row among a trade and its two neighbours on each side include that trade.
SELECT chain, tx_hash, log_index, block_number, pool_address, direction,
       regexp_matches(
           string_agg(CASE direction WHEN '0_to_1' THEN 'A' WHEN '1_to_0' THEN 'B' ELSE '-' END, '') OVER (
               PARTITION BY chain, block_number, pool_address
               ORDER BY log_index, tx_hash ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
           ),
           'ABA|BAB'
       ) AS is_potential_sandwich_leg
FROM stage_swaps
