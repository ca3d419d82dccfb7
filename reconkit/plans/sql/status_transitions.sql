WITH moves AS (
    SELECT
        *,
        row_number() OVER trade AS version_no,
        lag(updated_at) OVER trade AS previous_at,
        lag(amount) OVER trade AS old_amount,
        lag(status) OVER trade AS old_status
    FROM (SELECT DISTINCT * FROM trade_history WHERE updated_at IS NOT NULL)
    WINDOW trade AS (
        PARTITION BY trade_id
        ORDER BY updated_at NULLS FIRST, trade_ref NULLS FIRST, amount NULLS FIRST,
            status NULLS FIRST
    )
)
SELECT
    old_status AS from_status,
    status AS to_status,
    count(*) AS move_count,
    count(DISTINCT trade_id) AS trade_count,
    avg(epoch_us(updated_at) - epoch_us(previous_at)) / 1e6 AS mean_seconds
FROM moves
WHERE version_no > 1
GROUP BY ALL
