SELECT
    commodity,
    coalesce(sum(amount) FILTER (direction = 'BUY'), 0) AS gross_buy,
    coalesce(sum(amount) FILTER (direction = 'SELL'), 0) AS gross_sell,
    coalesce(sum(CASE WHEN direction = 'BUY' THEN amount ELSE -amount END), 0) AS net_position,
    if(net_position > 50000, 'BREACHED', 'OK') AS status
FROM oracle_trades
GROUP BY commodity
ORDER BY net_position DESC, commodity NULLS FIRST
