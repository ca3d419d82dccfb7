WITH starting AS (
    SELECT trade_id, trade_ref, amount, status, desk_id, NULL::TIMESTAMP AS received_at
    FROM current_trades
    WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY valid_from DESC, trade_ref DESC NULLS LAST, amount DESC NULLS LAST,
            status DESC NULLS LAST, desk_id DESC NULLS LAST
    ) = 1
)
SELECT *
FROM (FROM starting UNION ALL FROM new_trades WHERE trade_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY received_at DESC NULLS LAST, trade_ref DESC NULLS LAST, amount DESC NULLS LAST,
        status DESC NULLS LAST, desk_id DESC NULLS LAST
) = 1
