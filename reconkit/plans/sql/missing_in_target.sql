SELECT * FROM oracle_trades ANTI JOIN sqlserver_trades USING (trade_id)
