WITH mismatches AS (
    SELECT DISTINCT trade_id, s.amount AS oracle_amount, t.amount AS sqlserver_amount
    FROM oracle_trades s JOIN sqlserver_trades t USING (trade_id)
    WHERE s.amount <> t.amount
)
SELECT
    *,
    CASE
        WHEN sqlserver_amount = -oracle_amount THEN 'SIGN'
        WHEN sqlserver_amount = oracle_amount::DECIMAL(30, 2) * 100
            OR oracle_amount = sqlserver_amount::DECIMAL(30, 2) * 100 THEN 'SCALE'
        WHEN sqlserver_amount = trunc(sqlserver_amount)
            AND abs(oracle_amount::DECIMAL(30, 2) - sqlserver_amount) < 1 THEN 'CENTS_LOST'
        WHEN EXISTS (
            SELECT 1 FROM trade_history h
            WHERE h.trade_id = m.trade_id AND h.amount = m.sqlserver_amount
        ) THEN 'OTHER_VERSION'
        ELSE 'UNEXPLAINED'
    END AS cause
FROM mismatches m
