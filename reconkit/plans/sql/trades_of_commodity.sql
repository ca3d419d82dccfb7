SELECT * FROM oracle_trades WHERE commodity = 'COPPER'
