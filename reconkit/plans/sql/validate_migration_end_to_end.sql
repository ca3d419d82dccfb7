WITH clean AS (
    SELECT DISTINCT * FROM oracle_trades WHERE amount IS NOT NULL AND trade_date IS NOT NULL
)
SELECT 'total_oracle_rows' AS metric, count(*) AS value FROM clean
UNION ALL
SELECT 'total_sqlserver_rows', count(*) FROM sqlserver_trades
UNION ALL
SELECT 'missing_in_target', count(*) FROM clean ANTI JOIN sqlserver_trades USING (trade_id)
UNION ALL
SELECT 'amount_mismatches', count(*)
FROM clean s JOIN sqlserver_trades t USING (trade_id)
WHERE s.amount <> t.amount
UNION ALL
SELECT 'unmatched_commodity_codes', count(*)
FROM clean ANTI JOIN commodity_ref USING (commodity_code)
