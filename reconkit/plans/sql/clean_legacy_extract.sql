WITH typed AS (
    SELECT
        trade_id,
        upper(commodity) AS commodity,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(amount AS DECIMAL(18, 2))
        END AS amount,
        trade_date,
        desk_id
    FROM (SELECT DISTINCT * FROM dirty_trades)
)
SELECT * FROM typed WHERE amount IS NOT NULL AND trim(trade_date, ' ') <> ''
