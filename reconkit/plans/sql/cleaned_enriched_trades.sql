WITH clean AS (
    SELECT DISTINCT * FROM oracle_trades WHERE amount IS NOT NULL AND trade_date IS NOT NULL
)
SELECT
    trade_id,
    trade_ref,
    commodity_code,
    commodity_name,
    amount,
    currency,
    CAST(
        sign(amount) * ((abs(amount)::DECIMAL(38, 2) * 200 + lot_size)::HUGEINT
            // nullif(2 * lot_size::HUGEINT, 0))::DECIMAL(36, 0) * 0.01
        AS DECIMAL(18, 2)
    ) AS trade_value_lots,
    trade_date,
    desk_id
FROM clean LEFT JOIN commodity_ref USING (commodity_code)
