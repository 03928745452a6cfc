-- uses: pool_statuses, highest_checkpoints
SELECT chain, pool_address, protocol, confirmations, checkpoint_block, from_block, to_block,
       CASE WHEN from_block <= to_block THEN 'due' WHEN from_block > to_block THEN 'caught_up'
            ELSE 'no_final_block' END AS status,
       IF(from_block <= to_block, (to_block - from_block + 10) // 10, 0) AS chunks
FROM (
    SELECT chain, pool_address, protocol, confirmations, last_block AS checkpoint_block,
           IF(tip_block - confirmations >= 0, tip_block - confirmations, NULL) AS to_block,
           CASE WHEN to_block IS NULL THEN NULL WHEN last_block IS NULL THEN greatest(0, to_block - 999)
                ELSE last_block + 1 END AS from_block
    FROM pool_statuses
    LEFT JOIN chain_tips USING (chain)
    LEFT JOIN highest_checkpoints USING (pool_address)
    WHERE status = 'active'
)
