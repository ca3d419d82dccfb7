WITH texts AS (
    SELECT DISTINCT
        trade_id,
        commodity,
        desk_id,
        amount AS amount_text,
        trade_date AS date_text,
        trim(amount, ' ') AS a,
        trim(trade_date, ' ') AS d,
        '(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?)'
            AS number
    FROM dirty_trades
)
SELECT
    * EXCLUDE (a, d, number),
    CASE
        WHEN regexp_full_match(a, '[+-]?' || number)
            THEN TRY_CAST(replace(a, ',', '') AS DECIMAL(18, 2))
        WHEN regexp_full_match(a, '\(' || number || '\)')
            THEN -TRY_CAST(replace(a[2:-2], ',', '') AS DECIMAL(18, 2))
    END AS amount,
    CASE WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}')
        AND NOT contains(d, '0000')
        THEN try_strptime(d, ['%Y-%m-%d', '%d/%m/%Y', '%d-%b-%Y'])::DATE
    END AS trade_date,
    amount IS NOT NULL AND trade_date IS NOT NULL AS is_usable
FROM texts
