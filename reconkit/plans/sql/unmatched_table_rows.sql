SELECT
    * EXCLUDE (system_name),
    count(*) FILTER (system_name = 'oracle') AS oracle_rows,
    count(*) FILTER (system_name = 'sqlserver') AS sqlserver_rows
FROM counterparties
GROUP BY ALL
HAVING oracle_rows <> sqlserver_rows
