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
)
SELECT
    trade_id,
    (SELECT count(*) FROM oracle_trades o WHERE o.trade_id = s.trade_id) AS oracle_rows,
    (SELECT count(*) FROM sqlserver_trades o WHERE o.trade_id = t.trade_id) AS sqlserver_rows,
    s.amount AS oracle_amount,
    t.amount AS sqlserver_amount,
    CASE
        WHEN t.trade_id IS NULL THEN 'MISSING'
        WHEN s.trade_id IS NULL THEN 'UNEXPECTED'
        WHEN s.amount IS NOT DISTINCT FROM t.amount THEN 'MATCH'
        ELSE 'MISMATCH'
    END AS outcome
FROM s FULL JOIN t USING (trade_id)
