WITH s AS (SELECT trade_id, min(loaded_at) AS sent FROM oracle_trades GROUP BY ALL),
t AS (SELECT trade_id, min(loaded_at) AS received FROM sqlserver_trades GROUP BY ALL),
days AS (
    SELECT
        sent::DATE AS load_date,
        count(*) AS trade_count,
        list_sort(list((epoch_us(received) - epoch_us(sent)) / 1e6)) AS lags
    FROM s JOIN t USING (trade_id)
    WHERE sent IS NOT NULL AND received IS NOT NULL
    GROUP BY ALL
)
SELECT
    load_date,
    trade_count,
    lags[(trade_count + 1) // 2] AS median_seconds,
    lags[(95 * trade_count + 99) // 100] AS p95_seconds,
    lags[-1] AS max_seconds,
    len([seconds FOR seconds IN lags IF seconds > 86400]) AS late_trades
FROM days
