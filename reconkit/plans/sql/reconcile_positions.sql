SELECT
    book_id,
    commodity_code,
    position_date,
    count(*) FILTER (system_name = 'oracle') AS oracle_rows,
    count(*) FILTER (system_name = 'sqlserver') AS sqlserver_rows,
    (sum(lots) FILTER (system_name = 'oracle'))::BIGINT AS oracle_lots,
    (sum(lots) FILTER (system_name = 'sqlserver'))::BIGINT AS sqlserver_lots,
    sum(market_value) FILTER (system_name = 'oracle') AS oracle_value,
    sum(market_value) FILTER (system_name = 'sqlserver') AS sqlserver_value,
    CASE
        WHEN sqlserver_rows = 0 THEN 'MISSING'
        WHEN oracle_rows = 0 THEN 'UNEXPECTED'
        WHEN oracle_rows <> sqlserver_rows THEN 'ROW_COUNT'
        WHEN oracle_lots IS DISTINCT FROM sqlserver_lots
            OR oracle_value IS DISTINCT FROM sqlserver_value THEN 'VALUES'
    END AS outcome
FROM positions
WHERE system_name IN ('oracle', 'sqlserver')
GROUP BY book_id, commodity_code, position_date
HAVING outcome IS NOT NULL
