WITH payments AS (
    SELECT *, row_number() OVER () AS row_no FROM settlements WHERE system_name = 'oracle'
)
SELECT
    p.settlement_id,
    p.trade_id,
    p.settlement_date,
    p.amount AS paid_amount,
    c.valid_from,
    c.amount AS trade_amount,
    c.status AS trade_status
FROM payments p LEFT JOIN current_trades c
    ON c.trade_id = p.trade_id
    AND c.valid_from <= p.settlement_date
    AND p.settlement_date < coalesce(c.valid_to, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY p.row_no
    ORDER BY c.valid_from DESC, c.amount DESC NULLS LAST, c.status DESC NULLS LAST
) = 1
