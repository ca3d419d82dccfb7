WITH chosen AS (
    SELECT * FROM current_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_id, valid_from
        ORDER BY is_current DESC, valid_to DESC NULLS FIRST, trade_ref DESC NULLS LAST,
            amount DESC NULLS LAST, status DESC NULLS LAST, desk_id DESC NULLS LAST
    ) = 1
),
ended AS (
    SELECT
        *,
        coalesce(
            lead(valid_from) OVER (PARTITION BY trade_id ORDER BY valid_from),
            CASE
                WHEN trade_id IN (SELECT trade_id FROM current_trades WHERE is_current) THEN NULL
                WHEN valid_to >= valid_from THEN valid_to
                ELSE valid_from + 1
            END
        ) AS ends_on
    FROM chosen
)
SELECT
    trade_id, trade_ref, amount, status, desk_id,
    ends_on IS NULL AS is_current, valid_from, ends_on AS valid_to
FROM ended
