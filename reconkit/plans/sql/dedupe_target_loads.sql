WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST, direction NULLS FIRST,
            desk_id NULLS FIRST, trade_date NULLS FIRST, status NULLS FIRST
    ) AS load_no
    FROM sqlserver_trades
)
SELECT * EXCLUDE (load_no) FROM numbered WHERE load_no = 1
