SELECT
    trade_id,
    currency,
    count(*) FILTER (system_name = 'oracle') AS oracle_rows,
    count(*) FILTER (system_name = 'sqlserver') AS sqlserver_rows,
    coalesce(sum(amount) FILTER (system_name = 'oracle'), 0) AS oracle_total,
    coalesce(sum(amount) FILTER (system_name = 'sqlserver'), 0) AS sqlserver_total,
    CASE
        WHEN sqlserver_rows = 0 THEN 'MISSING'
        WHEN oracle_rows = 0 THEN 'UNEXPECTED'
        WHEN abs(oracle_total - sqlserver_total) > 0.01 THEN 'MISMATCH'
        WHEN oracle_rows <> sqlserver_rows THEN 'REGROUPED'
    END AS outcome
FROM settlements
WHERE system_name IN ('oracle', 'sqlserver')
GROUP BY trade_id, currency
HAVING outcome IS NOT NULL
