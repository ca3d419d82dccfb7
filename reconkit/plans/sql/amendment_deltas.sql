WITH moves AS (
    SELECT
        *,
        row_number() OVER trade AS version_no,
        lag(updated_at) OVER trade AS previous_at,
        lag(amount) OVER trade AS old_amount,
        lag(status) OVER trade AS old_status
    FROM (SELECT DISTINCT * FROM trade_history WHERE updated_at IS NOT NULL)
    WINDOW trade AS (
        PARTITION BY trade_id
        ORDER BY updated_at NULLS FIRST, trade_ref NULLS FIRST, amount NULLS FIRST,
            status NULLS FIRST
    )
)
SELECT
    trade_id,
    version_no,
    previous_at,
    updated_at,
    old_amount,
    amount AS new_amount,
    (amount::DECIMAL(19, 2) - old_amount)::DECIMAL(19, 2) AS amount_change,
    old_status,
    status AS new_status
FROM moves
WHERE version_no > 1 AND (amount IS DISTINCT FROM old_amount OR status IS DISTINCT FROM old_status)
