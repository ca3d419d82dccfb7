WITH counts AS (
    SELECT
        'trades' AS table_name,
        (SELECT count(*) FROM oracle_trades) AS oracle_rows,
        (SELECT count(*) FROM sqlserver_trades) AS sqlserver_rows
    UNION ALL
    SELECT
        'positions',
        count(*) FILTER (system_name = 'oracle'),
        count(*) FILTER (system_name = 'sqlserver')
    FROM positions
    UNION ALL
    SELECT
        'settlements',
        count(*) FILTER (system_name = 'oracle'),
        count(*) FILTER (system_name = 'sqlserver')
    FROM settlements
    UNION ALL
    SELECT
        'counterparties',
        count(*) FILTER (system_name = 'oracle'),
        count(*) FILTER (system_name = 'sqlserver')
    FROM counterparties
)
SELECT *, oracle_rows - sqlserver_rows AS difference, if(difference = 0, 'PASS', 'FAIL') AS status
FROM counts
WHERE oracle_rows <> sqlserver_rows
