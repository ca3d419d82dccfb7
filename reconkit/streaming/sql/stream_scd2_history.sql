WITH changes AS (
    SELECT * FROM new_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id, received_at
        ORDER BY trade_ref DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST,
            desk_id DESC NULLS LAST
    ) = 1
),
opening AS (
    SELECT * FROM changes
    WINDOW trade AS (PARTITION BY trade_id ORDER BY received_at)
    QUALIFY row_number() OVER trade = 1
        OR amount IS DISTINCT FROM lag(amount) OVER trade
        OR status IS DISTINCT FROM lag(status) OVER trade
)
SELECT
    * EXCLUDE (received_at),
    lead(received_at) OVER trade IS NULL AS is_current,
    received_at AS valid_from,
    lead(received_at) OVER trade AS valid_to
FROM opening
WINDOW trade AS (PARTITION BY trade_id ORDER BY received_at)
