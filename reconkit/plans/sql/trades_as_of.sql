WITH states AS (
    SELECT * FROM trade_history
    WHERE updated_at <= TIMESTAMP '2023-11-30 12:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY updated_at DESC NULLS LAST, trade_ref DESC NULLS LAST,
            amount DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
)
SELECT
    *,
    (
        SELECT count(*) FROM trade_history h
        WHERE h.trade_id = states.trade_id AND h.updated_at > TIMESTAMP '2023-11-30 12:00:00'
    ) AS later_versions
FROM states
