WITH first_loads AS (
    SELECT * FROM sqlserver_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST, direction NULLS FIRST,
            desk_id NULLS FIRST, trade_date NULLS FIRST, status NULLS FIRST
    ) = 1
)
SELECT *
FROM first_loads
JOIN (SELECT trade_id, count(*) AS load_count FROM sqlserver_trades GROUP BY ALL) USING (trade_id)
