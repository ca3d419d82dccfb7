SELECT
    row_number() OVER (
        ORDER BY trade_id, updated_at NULLS FIRST, trade_ref NULLS FIRST, amount NULLS FIRST,
            status NULLS FIRST
    ) AS row_no,
    *
FROM trade_history
