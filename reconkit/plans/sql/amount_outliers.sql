WITH centred AS (
    SELECT
        trade_id,
        commodity_code,
        amount,
        quantile_disc(amount, 0.5) OVER (PARTITION BY commodity_code) AS median_amount,
        abs(amount::DECIMAL(19, 2) - median_amount)::DECIMAL(19, 2) AS distance
    FROM sqlserver_trades
    WHERE amount IS NOT NULL AND commodity_code IS NOT NULL
)
SELECT
    * EXCLUDE (distance),
    quantile_disc(distance, 0.5) OVER (PARTITION BY commodity_code) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND distance > 50 * median_deviation::DECIMAL(30, 2)
