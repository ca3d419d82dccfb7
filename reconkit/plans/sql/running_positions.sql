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
)
SELECT *, if(running_net > 50000, 'BREACHED', 'OK') AS status FROM running
