WITH nets AS (
    SELECT
        commodity_code,
        count(*) AS row_count,
        coalesce(sum(CASE WHEN direction = 'BUY' THEN amount ELSE -amount END), 0) AS net_position
    FROM (SELECT DISTINCT * FROM oracle_trades)
    GROUP BY commodity_code
)
SELECT
    commodity_code,
    commodity_name,
    row_count,
    net_position,
    CAST(
        sign(net_position) * ((abs(net_position) * 200 + lot_size)::HUGEINT
            // nullif(2 * lot_size::HUGEINT, 0))::DECIMAL(36, 0) * 0.01
        AS DECIMAL(38, 2)
    ) AS net_lots,
    if(net_position > 50000, 'BREACHED', 'OK') AS status
FROM nets LEFT JOIN commodity_ref USING (commodity_code)
