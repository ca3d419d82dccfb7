WITH daily AS (
    SELECT * FROM trade_history
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id, updated_at::DATE
        ORDER BY updated_at DESC NULLS LAST, trade_ref DESC NULLS LAST,
            amount DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
),
opening AS (
    SELECT * FROM daily
    WINDOW trade AS (PARTITION BY trade_id ORDER BY updated_at)
    QUALIFY row_number() OVER trade = 1
        OR amount IS DISTINCT FROM lag(amount) OVER trade
        OR status IS DISTINCT FROM lag(status) OVER trade
)
SELECT
    * EXCLUDE (updated_at),
    lead(updated_at) OVER trade IS NULL AS is_current,
    updated_at::DATE AS valid_from,
    (lead(updated_at) OVER trade)::DATE AS valid_to
FROM opening
WINDOW trade AS (PARTITION BY trade_id ORDER BY updated_at)
