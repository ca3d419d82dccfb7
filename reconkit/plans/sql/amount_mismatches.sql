SELECT
    trade_id,
    s.trade_ref,
    s.amount AS oracle_amount,
    t.amount AS sqlserver_amount,
    abs(s.amount::DECIMAL(19, 2) - t.amount)::DECIMAL(19, 2) AS difference
FROM oracle_trades s JOIN sqlserver_trades t USING (trade_id)
WHERE s.amount <> t.amount
