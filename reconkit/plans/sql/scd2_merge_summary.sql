WITH batch AS (
    SELECT * FROM new_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY received_at DESC NULLS LAST, trade_ref DESC NULLS LAST, amount DESC NULLS LAST,
            status DESC NULLS LAST, desk_id DESC NULLS LAST
    ) = 1
),
classified AS (
    SELECT
        b.*,
        CASE
            WHEN trade_id NOT IN (SELECT trade_id FROM current_trades WHERE is_current) THEN 'NEW'
            WHEN EXISTS (
                SELECT 1 FROM current_trades c
                WHERE c.trade_id = b.trade_id AND c.is_current
                    AND (c.amount IS DISTINCT FROM b.amount OR c.status IS DISTINCT FROM b.status)
            ) THEN 'CHANGED'
            ELSE 'UNCHANGED'
        END AS change_type
    FROM batch b
),
figures AS (
    SELECT
        (SELECT count(*) FROM classified WHERE change_type = 'NEW') AS new_records,
        (SELECT count(*) FROM classified WHERE change_type = 'CHANGED') AS changed_records,
        count(*) FILTER (is_current AND change_type = 'CHANGED') AS expired_records,
        count(*) - expired_records AS preserved_records
    FROM current_trades LEFT JOIN classified USING (trade_id)
)
SELECT metric, value
FROM (
    SELECT
        *, new_records + changed_records + expired_records + preserved_records AS total_final_rows
    FROM figures
) UNPIVOT (value FOR metric IN (COLUMNS(*)))
