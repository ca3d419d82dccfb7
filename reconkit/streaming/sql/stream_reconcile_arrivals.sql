SELECT
    s.trade_id,
    s.loaded_at AS oracle_loaded_at,
    t.loaded_at AS sqlserver_loaded_at,
    s.amount AS oracle_amount,
    t.amount AS sqlserver_amount,
    CASE
        WHEN t.trade_id IS NULL THEN 'OVERDUE'
        WHEN s.amount <> t.amount THEN 'MISMATCH'
        ELSE 'ARRIVED'
    END AS outcome
FROM oracle_trades s LEFT JOIN sqlserver_trades t
    ON t.trade_id = s.trade_id
    AND t.loaded_at BETWEEN s.loaded_at AND s.loaded_at + INTERVAL 24 HOUR
WHERE s.loaded_at IS NOT NULL
