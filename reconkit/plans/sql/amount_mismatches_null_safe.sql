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
SELECT
    trade_id,
    s.trade_ref,
    s.amount AS oracle_amount,
    t.amount AS sqlserver_amount,
    abs(s.amount::DECIMAL(19, 2) - t.amount)::DECIMAL(19, 2) AS difference
FROM oracle_trades s JOIN first_loads t USING (trade_id)
WHERE s.amount IS DISTINCT FROM t.amount
