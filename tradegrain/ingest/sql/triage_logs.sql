-- uses: pool_statuses
SELECT log_id, logs.chain, protocol,
       CASE
           WHEN protocol IS NULL THEN 'unknown_pool'
           WHEN lower(topics[1]) IS DISTINCT FROM IF(
               protocol = 'uniswap_v2',
               '0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822',
               '0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67'
           ) THEN 'other_event'
           WHEN regexp_full_match(topics[2], '0x[0-9a-fA-F]{64}')
               AND regexp_full_match(topics[3], '0x[0-9a-fA-F]{64}')
               AND regexp_full_match(data_hex, '(0x)?([0-9a-fA-F]{2})*')
               AND length(regexp_replace(data_hex, '^0x', '')) >= IF(protocol = 'uniswap_v2', 256, 320)
               AND regexp_full_match(block_number_hex, '0x[0-9a-fA-F]{1,15}')
               AND regexp_full_match(log_index_hex, '0x[0-9a-fA-F]{1,15}')
               AND transaction_hash IS NOT NULL THEN 'swap'
           ELSE 'malformed'
       END AS status
FROM raw_logs AS logs
LEFT JOIN pool_statuses AS pool
    ON pool.status = 'active' AND pool.chain = logs.chain AND pool.pool_address = lower(logs.address)
