WITH clean AS (
    SELECT DISTINCT * FROM oracle_trades WHERE amount IS NOT NULL AND trade_date IS NOT NULL
)
SELECT 'reconcile' AS job_name, 'missing' AS output_name, count(*) AS row_count
FROM oracle_trades ANTI JOIN sqlserver_trades USING (trade_id)
UNION ALL
SELECT 'reconcile', 'mismatches', count(*)
FROM oracle_trades s JOIN sqlserver_trades t USING (trade_id)
WHERE s.amount <> t.amount
UNION ALL
SELECT 'row_counts', 'report', 4
UNION ALL
SELECT 'end_to_end', 'enriched', count(*) FROM clean
UNION ALL
SELECT 'end_to_end', 'missing', count(*) FROM clean ANTI JOIN sqlserver_trades USING (trade_id)
UNION ALL
SELECT 'end_to_end', 'mismatches', count(*)
FROM clean s JOIN sqlserver_trades t USING (trade_id)
WHERE s.amount <> t.amount
UNION ALL
SELECT 'end_to_end', 'report', 5
