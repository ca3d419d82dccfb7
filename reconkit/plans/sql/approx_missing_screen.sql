SELECT trade_id, count(*) AS source_rows
FROM oracle_trades ANTI JOIN sqlserver_trades USING (trade_id)
GROUP BY trade_id
