WITH days AS (
    SELECT
        *,
        unnest(range(valid_from, least(valid_to, DATE '2024-01-17'), INTERVAL 1 DAY))::DATE
            AS book_date
    FROM current_trades
)
SELECT
    book_date, desk_id, status, count(*) AS version_count, coalesce(sum(amount), 0) AS total_amount
FROM days
GROUP BY ALL
