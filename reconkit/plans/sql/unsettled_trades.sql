WITH trades AS (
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
    t.trade_id,
    t.desk_id,
    t.amount,
    count(p.settlement_id) AS payment_count,
    coalesce(sum(p.amount), 0) AS paid_amount,
    t.amount - paid_amount AS open_amount
FROM trades t LEFT JOIN settlements p ON p.trade_id = t.trade_id AND p.system_name = 'sqlserver'
WHERE t.status = 'SETTLED'
GROUP BY t.trade_id, t.desk_id, t.amount
HAVING abs(open_amount) > 0.01
