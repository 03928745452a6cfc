-- uses: plan_block_ranges
SELECT pool_address, old.last_block AS previous_block, coalesce(to_block, old.last_block) AS last_block,
       CASE WHEN to_block IS NULL THEN 'kept' WHEN old.last_block IS NULL THEN 'inserted' ELSE 'advanced' END AS action
FROM highest_checkpoints AS old
FULL JOIN (SELECT * FROM plan_block_ranges WHERE status = 'due') USING (pool_address)
