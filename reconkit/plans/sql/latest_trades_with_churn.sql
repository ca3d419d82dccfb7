WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY trade_id) AS version_count
    FROM trade_history
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY updated_at DESC NULLS LAST, trade_ref DESC NULLS LAST,
            amount DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
)
SELECT
    trade_id,
    trade_ref,
    amount,
    status,
    version_count,
    if(version_count > 3, 'HIGH_CHURN', 'NORMAL') AS churn_flag,
    updated_at
FROM latest
