WITH s AS (
    SELECT * FROM oracle_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST, direction NULLS FIRST,
            desk_id NULLS FIRST, trade_date NULLS FIRST, status NULLS FIRST
    ) = 1
),
t AS (
    SELECT * FROM sqlserver_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST, direction NULLS FIRST,
            desk_id NULLS FIRST, trade_date NULLS FIRST, status NULLS FIRST
    ) = 1
),
unchanged AS (
    SELECT * EXCLUDE (loaded_at) FROM s
    INTERSECT
    SELECT * EXCLUDE (loaded_at) FROM t
)
SELECT *, 'KEPT' AS repair_action FROM t SEMI JOIN unchanged USING (trade_id)
UNION ALL
SELECT *, if(trade_id IN (SELECT trade_id FROM t), 'UPDATED', 'INSERTED')
FROM s ANTI JOIN unchanged USING (trade_id)
