SELECT
    trade_id,
    trade_ref,
    commodity_code,
    commodity_name,
    amount,
    lot_size,
    CAST(
        sign(amount) * ((abs(amount)::DECIMAL(38, 2) * 200 + lot_size)::HUGEINT
            // nullif(2 * lot_size::HUGEINT, 0))::DECIMAL(36, 0) * 0.01
        AS DECIMAL(18, 2)
    ) AS trade_value_lots,
    currency,
    desk_id
FROM oracle_trades LEFT JOIN commodity_ref USING (commodity_code)
