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
candidates AS (
    SELECT
        lost.trade_id AS oracle_trade_id,
        stray.trade_id AS sqlserver_trade_id,
        abs(lost.amount::DECIMAL(19, 2) - stray.amount)::DECIMAL(19, 2) AS difference
    FROM (FROM s ANTI JOIN t USING (trade_id)) lost
    JOIN (FROM t ANTI JOIN s USING (trade_id)) stray
        USING (commodity_code, direction, desk_id, trade_date)
    WHERE difference <= 2
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY oracle_trade_id ORDER BY difference, sqlserver_trade_id) = 1
    AND row_number() OVER (PARTITION BY sqlserver_trade_id ORDER BY difference, oracle_trade_id) = 1
