WITH failures AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (amount IS NULL) AS amount_present,
        count(*) FILTER (trade_date IS NULL) AS date_present,
        count(*) FILTER (direction IS NULL OR direction NOT IN ('BUY', 'SELL')) AS direction_known,
        count(*) FILTER (commodity <> upper(commodity)) AS commodity_upper,
        count(*) FILTER (r.commodity_code IS NULL) AS code_in_reference,
        count(*) FILTER (copies > 1) AS id_unique
    FROM (SELECT *, count(*) OVER (PARTITION BY trade_id) AS copies FROM oracle_trades) t
    LEFT JOIN commodity_ref r ON r.commodity_code = t.commodity_code
)
SELECT rule_name, checked_rows, failed_rows, if(failed_rows = 0, 'PASS', 'FAIL') AS status
FROM failures UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (checked_rows))))
