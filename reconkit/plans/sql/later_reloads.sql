SELECT * FROM sqlserver_trades
QUALIFY rank() OVER (PARTITION BY trade_id ORDER BY loaded_at NULLS FIRST) > 1
