WITH clean AS (
    SELECT DISTINCT * FROM oracle_trades WHERE amount IS NOT NULL AND trade_date IS NOT NULL
)
SELECT
    if(t.trade_id IS NULL, 'MISSING', 'MISMATCH') AS break_type,
    s.trade_id,
    s.trade_ref,
    s.desk_id,
    r.commodity_name,
    r.currency,
    s.amount AS oracle_amount,
    t.amount AS sqlserver_amount,
    abs(s.amount::DECIMAL(19, 2) - t.amount)::DECIMAL(19, 2) AS variance
FROM clean s
LEFT JOIN commodity_ref r ON r.commodity_code = s.commodity_code
LEFT JOIN sqlserver_trades t ON t.trade_id = s.trade_id
WHERE t.trade_id IS NULL OR s.amount <> t.amount
