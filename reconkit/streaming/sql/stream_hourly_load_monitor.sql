SELECT
    date_trunc('hour', loaded_at) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (trade_id IS NULL OR amount IS NULL OR trade_date IS NULL) AS incomplete_rows,
    count(*) FILTER (r.commodity_code IS NULL) AS unmatched_rows,
    coalesce(sum(amount), 0) AS total_amount
FROM sqlserver_trades t LEFT JOIN commodity_ref r ON r.commodity_code = t.commodity_code
WHERE loaded_at IS NOT NULL
GROUP BY hour_start
