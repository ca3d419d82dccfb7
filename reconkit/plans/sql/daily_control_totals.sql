WITH s AS (SELECT trade_date, count(*) AS n, sum(amount) AS total FROM oracle_trades GROUP BY ALL),
t AS (SELECT trade_date, count(*) AS n, sum(amount) AS total FROM sqlserver_trades GROUP BY ALL)
SELECT
    coalesce(s.trade_date, t.trade_date) AS trade_date,
    coalesce(s.n, 0) AS oracle_rows,
    coalesce(t.n, 0) AS sqlserver_rows,
    coalesce(s.total, 0) AS oracle_total,
    coalesce(t.total, 0) AS sqlserver_total,
    if(oracle_rows = sqlserver_rows AND oracle_total = sqlserver_total, 'PASS', 'FAIL') AS status
FROM s FULL JOIN t ON s.trade_date IS NOT DISTINCT FROM t.trade_date
