-- uses: pool_statuses
SELECT pool_name, chain, protocol, pool_address, status FROM pool_statuses
