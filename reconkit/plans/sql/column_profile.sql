WITH trades AS (
    SELECT 'oracle' AS system_name, true AS is_row, * FROM oracle_trades
    UNION ALL
    SELECT 'sqlserver', true, * FROM sqlserver_trades
),
systems AS (SELECT unnest(['oracle', 'sqlserver']) AS system_name),
loads AS (FROM systems LEFT JOIN trades USING (system_name)),
profiles (system_name, column_name, row_count, filled, distinct_count, min_value, max_value) AS (
    SELECT system_name, 'trade_id', count(is_row), count(trade_id),
        count(DISTINCT trade_id), min(trade_id)::VARCHAR, max(trade_id)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'trade_ref', count(is_row), count(trade_ref),
        count(DISTINCT trade_ref), min(trade_ref)::VARCHAR, max(trade_ref)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'commodity', count(is_row), count(commodity),
        count(DISTINCT commodity), min(commodity)::VARCHAR, max(commodity)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'commodity_code', count(is_row), count(commodity_code),
        count(DISTINCT commodity_code), min(commodity_code)::VARCHAR, max(commodity_code)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'amount', count(is_row), count(amount),
        count(DISTINCT amount), min(amount)::VARCHAR, max(amount)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'direction', count(is_row), count(direction),
        count(DISTINCT direction), min(direction)::VARCHAR, max(direction)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'desk_id', count(is_row), count(desk_id),
        count(DISTINCT desk_id), min(desk_id)::VARCHAR, max(desk_id)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'trade_date', count(is_row), count(trade_date),
        count(DISTINCT trade_date), min(trade_date)::VARCHAR, max(trade_date)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'status', count(is_row), count(status),
        count(DISTINCT status), min(status)::VARCHAR, max(status)::VARCHAR
    FROM loads GROUP BY system_name
    UNION ALL
    SELECT system_name, 'loaded_at', count(is_row), count(loaded_at),
        count(DISTINCT loaded_at), strftime(min(loaded_at), '%Y-%m-%d %H:%M:%S'),
        strftime(max(loaded_at), '%Y-%m-%d %H:%M:%S')
    FROM loads GROUP BY system_name
)
SELECT
    system_name,
    column_name,
    row_count,
    row_count - filled AS null_count,
    distinct_count,
    min_value,
    max_value
FROM profiles
