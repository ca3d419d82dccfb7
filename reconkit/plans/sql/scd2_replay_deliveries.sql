WITH RECURSIVE batches AS (
    SELECT *, received_at::DATE AS day, dense_rank() OVER (ORDER BY received_at::DATE) AS step
    FROM new_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id, received_at::DATE
        ORDER BY received_at DESC, trade_ref DESC NULLS LAST, amount DESC NULLS LAST,
            status DESC NULLS LAST, desk_id DESC NULLS LAST
    ) = 1
),
-- The whole table after each delivery in turn.
states AS (
    SELECT 0::BIGINT AS step, * FROM current_trades
    UNION ALL
    SELECT 0, NULL, NULL, NULL, NULL, NULL, false, NULL, NULL
    UNION ALL (
        WITH opening AS (
            SELECT b.* FROM batches b
            WHERE b.step = (SELECT max(step) + 1 FROM states) AND (
                SELECT bool_and(
                    s.amount IS NOT DISTINCT FROM b.amount
                    AND s.status IS NOT DISTINCT FROM b.status
                )
                FROM states s
                WHERE s.trade_id = b.trade_id AND s.is_current
            ) IS NOT TRUE
        )
        SELECT s.* REPLACE (
            s.step + 1 AS step,
            s.is_current AND o.day IS NULL AS is_current,
            if(s.is_current AND o.day IS NOT NULL, o.day, s.valid_to) AS valid_to
        )
        FROM states s LEFT JOIN opening o ON o.trade_id = s.trade_id
        WHERE s.step < (SELECT max(step) FROM batches)
        UNION ALL
        SELECT step, trade_id, trade_ref, amount, status, desk_id, true, day, NULL FROM opening
    )
)
-- The row without an id only kept the steps going for an empty table.
SELECT * EXCLUDE (step) FROM states
WHERE step = (SELECT max(step) FROM states) AND trade_id IS NOT NULL
