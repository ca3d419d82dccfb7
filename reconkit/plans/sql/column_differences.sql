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
source_values AS (
    FROM (SELECT trade_id, COLUMNS(* EXCLUDE (trade_id, loaded_at))::VARCHAR FROM s)
    UNPIVOT INCLUDE NULLS (oracle_value FOR column_name IN (COLUMNS(* EXCLUDE (trade_id))))
),
target_values AS (
    FROM (SELECT trade_id, COLUMNS(* EXCLUDE (trade_id, loaded_at))::VARCHAR FROM t)
    UNPIVOT INCLUDE NULLS (sqlserver_value FOR column_name IN (COLUMNS(* EXCLUDE (trade_id))))
)
SELECT trade_id, column_name, oracle_value, sqlserver_value
FROM source_values JOIN target_values USING (trade_id, column_name)
WHERE oracle_value IS DISTINCT FROM sqlserver_value
