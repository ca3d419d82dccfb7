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
newest AS (
    SELECT * FROM current_trades
    WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY valid_from DESC, amount DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
)
SELECT
    trade_id,
    b.trade_ref,
    b.amount AS new_amount,
    b.status AS new_status,
    b.desk_id,
    c.amount AS old_amount,
    c.status AS old_status,
    change_type
FROM classified b LEFT JOIN newest c USING (trade_id)
