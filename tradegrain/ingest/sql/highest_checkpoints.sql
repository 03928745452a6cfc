SELECT lower(pool_address) AS pool_address, max(last_block) AS last_block FROM pool_checkpoints GROUP BY 1
