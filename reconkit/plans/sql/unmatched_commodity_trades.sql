SELECT trade_id, trade_ref, amount, commodity_code
FROM oracle_trades ANTI JOIN commodity_ref USING (commodity_code)
