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
)
SELECT 'EXPIRE' AS merge_action, * REPLACE (false AS is_current, DATE '2024-01-16' AS valid_to)
FROM current_trades
WHERE is_current AND trade_id IN (SELECT trade_id FROM classified WHERE change_type = 'CHANGED')
UNION ALL
SELECT 'INSERT', trade_id, trade_ref, amount, status, desk_id, true, DATE '2024-01-16', NULL
FROM classified
WHERE change_type <> 'UNCHANGED'
