WITH sent AS (
    SELECT * FROM oracle_trades
    WHERE loaded_at IS NOT NULL AND NOT EXISTS (
        FROM sqlserver_trades t WHERE t.trade_id = oracle_trades.trade_id AND t.loaded_at IS NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY loaded_at, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST, direction NULLS FIRST,
            desk_id NULLS FIRST
    ) = 1
),
arrived AS (
    SELECT trade_id, min(loaded_at)::DATE AS arrived_on FROM sqlserver_trades GROUP BY trade_id
),
days_waited AS (
    SELECT
        unnest(generate_series(
            loaded_at::DATE, least(arrived_on - 1, DATE '2024-01-16'), INTERVAL 1 DAY
        ))::DATE AS backlog_date,
        desk_id,
        amount
    FROM sent LEFT JOIN arrived USING (trade_id)
)
SELECT
    backlog_date,
    desk_id,
    count(*) AS waiting_trades,
    coalesce(sum(abs(amount)), 0) AS waiting_amount
FROM days_waited
GROUP BY ALL
