WITH numbered AS (
    SELECT
        *,
        loaded_at IS DISTINCT FROM first_value(loaded_at) OVER trade AS is_later_load,
        row_number() OVER trade AS load_no
    FROM sqlserver_trades
    WINDOW trade AS (
        PARTITION BY trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST, direction NULLS FIRST,
            desk_id NULLS FIRST, trade_date NULLS FIRST, status NULLS FIRST
    )
)
SELECT * EXCLUDE (load_no) FROM numbered WHERE load_no > 1
