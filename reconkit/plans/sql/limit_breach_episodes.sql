WITH days AS (
    SELECT
        commodity_code,
        desk_id,
        trade_date,
        coalesce(sum(CASE WHEN direction = 'BUY' THEN amount ELSE -amount END), 0) AS day_net
    FROM oracle_trades
    WHERE trade_date IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT
        *,
        sum(day_net) OVER (PARTITION BY commodity_code, desk_id ORDER BY trade_date) AS running_net
    FROM days
),
ahead AS (
    SELECT
        *,
        min(trade_date) FILTER (running_net <= 50000) OVER (
            PARTITION BY commodity_code, desk_id ORDER BY trade_date DESC
        ) AS cleared_on
    FROM running
)
SELECT
    commodity_code,
    desk_id,
    min(trade_date) AS started_on,
    cleared_on,
    count(*) AS trading_days,
    max(running_net) AS peak_net,
    first(trade_date ORDER BY running_net DESC, trade_date) AS peak_on
FROM ahead
WHERE running_net > 50000
GROUP BY commodity_code, desk_id, cleared_on
