SELECT 'total_oracle_rows' AS metric, count(*) AS value FROM oracle_trades
UNION ALL
SELECT 'total_sqlserver_rows', count(*) FROM sqlserver_trades
UNION ALL
SELECT 'missing_in_target', count(*) FROM oracle_trades ANTI JOIN sqlserver_trades USING (trade_id)
UNION ALL
SELECT 'amount_mismatches', count(*)
FROM oracle_trades s JOIN sqlserver_trades t USING (trade_id)
WHERE s.amount <> t.amount
