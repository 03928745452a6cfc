-- uses: stage_swaps
SELECT chain, trader, count(*) AS trades, (sum(count(*)) OVER (PARTITION BY chain))::BIGINT AS chain_trades
FROM stage_swaps
GROUP BY chain, trader
QUALIFY trades * 100 >= chain_trades
