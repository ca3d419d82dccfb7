WITH loads AS (
    SELECT 'source' AS side, * FROM oracle_trades
    UNION ALL
    SELECT 'target' AS side, * FROM sqlserver_trades
),
firsts AS (
    SELECT side, trade_id, amount, count(*) OVER (PARTITION BY side, trade_id) AS copies,
        coalesce(sum(abs(amount)) OVER (PARTITION BY side, trade_id), 0)
            - coalesce(abs(amount), 0) AS reloaded
    FROM loads
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST
    ) = 1
),
s AS (FROM firsts WHERE side = 'source'),
t AS (FROM firsts WHERE side = 'target'),
faults (fault, trade_id, error) AS (
    SELECT 'MISSING', trade_id, amount FROM s ANTI JOIN t USING (trade_id)
    UNION ALL
    SELECT 'UNEXPECTED', trade_id, amount FROM t ANTI JOIN s USING (trade_id)
    UNION ALL
    SELECT 'MISMATCH', trade_id, coalesce(t.amount, 0)::DECIMAL(19, 2) - coalesce(s.amount, 0)
    FROM s JOIN t USING (trade_id)
    WHERE s.amount IS DISTINCT FROM t.amount
    UNION ALL
    SELECT 'DOUBLED', trade_id, greatest(t.reloaded - coalesce(s.reloaded, 0), 0)
    FROM t LEFT JOIN s USING (trade_id)
    WHERE t.copies > coalesce(s.copies, 1)
    UNION ALL
    SELECT 'WITHOUT_ID', trade_id, amount FROM sqlserver_trades WHERE trade_id IS NULL
)
SELECT
    fault,
    (SELECT count(DISTINCT trade_id) FROM loads) AS checked_keys,
    count(faults.fault) AS faulty_keys,
    coalesce(sum(abs(error)), 0)::DECIMAL(38, 2) AS amount_at_stake,
    CASE WHEN faulty_keys * 1000 <= (SELECT count(DISTINCT trade_id) FROM loads)
        THEN 'PASS' ELSE 'FAIL'
    END AS status
FROM (VALUES ('MISSING'), ('UNEXPECTED'), ('MISMATCH'), ('DOUBLED'), ('WITHOUT_ID')) kinds (fault)
LEFT JOIN faults USING (fault)
GROUP BY fault
