WITH trades AS (
    SELECT 'oracle' AS system_name, * FROM oracle_trades
    UNION ALL
    SELECT 'sqlserver', * FROM sqlserver_trades
),
checks (system_name, link_name, value, is_found) AS (
    SELECT system_name, 'trade_commodity', commodity_code,
        commodity_code IN (SELECT commodity_code FROM commodity_ref)
    FROM trades
    UNION ALL
    SELECT system_name, 'position_commodity', commodity_code,
        commodity_code IN (SELECT commodity_code FROM commodity_ref)
    FROM positions
    UNION ALL
    SELECT system_name, 'settlement_trade', trade_id::VARCHAR, EXISTS (
        SELECT 1 FROM trades p WHERE p.system_name = c.system_name AND p.trade_id = c.trade_id
    )
    FROM settlements c
    UNION ALL
    SELECT system_name, 'settlement_counterparty', counterparty, EXISTS (
        SELECT 1 FROM counterparties p
        WHERE p.system_name = c.system_name AND p.counterparty = c.counterparty
    )
    FROM settlements c
    UNION ALL
    SELECT system_name, 'counterparty_parent', parent_counterparty, EXISTS (
        SELECT 1 FROM counterparties p
        WHERE p.system_name = c.system_name AND p.counterparty = c.parent_counterparty
    )
    FROM counterparties c
),
links AS (
    SELECT system_name, unnest([
        'trade_commodity', 'position_commodity', 'settlement_trade', 'settlement_counterparty',
        'counterparty_parent'
    ]) AS link_name
    FROM (SELECT unnest(['oracle', 'sqlserver']) AS system_name)
)
SELECT
    system_name,
    link_name,
    count(value) AS checked_rows,
    count(value) FILTER (NOT is_found) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT is_found) AS orphan_values
FROM links LEFT JOIN checks USING (system_name, link_name)
GROUP BY ALL
