WITH latest AS (
    SELECT * FROM trade_history
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY updated_at DESC NULLS LAST, trade_ref DESC NULLS LAST,
            amount DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
),
counts AS (
    SELECT
        trade_id,
        count(*) AS version_count,
        list(updated_at ORDER BY updated_at NULLS LAST)[4] AS flagged_at
    FROM trade_history
    GROUP BY trade_id
)
SELECT trade_id, version_count, flagged_at, amount, status, updated_at
FROM counts JOIN latest USING (trade_id)
WHERE version_count > 3
