WITH deduplicated AS (SELECT DISTINCT * FROM dirty_trades),
with_amount AS (
    SELECT * FROM deduplicated
    WHERE
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(amount AS DECIMAL(18, 2))
        END IS NOT NULL
),
steps AS (
    SELECT 0 AS step_no, 'original' AS step_name, count(*) AS rows_after FROM dirty_trades
    UNION ALL SELECT 1, 'dedup', count(*) FROM deduplicated
    UNION ALL SELECT 2, 'amount', count(*) FROM with_amount
    UNION ALL SELECT 3, 'date', count(*) FROM with_amount WHERE trim(trade_date, ' ') <> ''
)
SELECT *, coalesce(lag(rows_after) OVER (ORDER BY step_no) - rows_after, 0) AS rows_removed
FROM steps
