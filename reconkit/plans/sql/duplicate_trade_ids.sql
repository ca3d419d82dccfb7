SELECT trade_id, count(*) AS occurrence_count
FROM sqlserver_trades
GROUP BY trade_id
HAVING occurrence_count > 1
