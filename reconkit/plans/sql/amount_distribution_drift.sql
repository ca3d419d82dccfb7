WITH loads AS (
    SELECT commodity_code, amount, true AS in_source FROM oracle_trades
    UNION ALL
    SELECT commodity_code, amount, false FROM sqlserver_trades
),
amounts AS (
    SELECT commodity_code, amount, count_if(in_source) AS sent, count_if(NOT in_source) AS received
    FROM loads
    WHERE amount IS NOT NULL AND commodity_code IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT
        commodity_code,
        (sum(sent) OVER code)::BIGINT AS oracle_rows,
        (sum(received) OVER code)::BIGINT AS sqlserver_rows,
        sum(sent) OVER (code ORDER BY amount) AS oracle_up_to,
        sum(received) OVER (code ORDER BY amount) AS sqlserver_up_to
    FROM amounts
    WINDOW code AS (PARTITION BY commodity_code)
)
SELECT
    commodity_code,
    oracle_rows,
    sqlserver_rows,
    max(abs(oracle_up_to / oracle_rows - sqlserver_up_to / sqlserver_rows)) AS max_gap
FROM counts
WHERE oracle_rows > 0 AND sqlserver_rows > 0
GROUP BY ALL
