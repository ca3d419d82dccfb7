WITH flagged AS (
    SELECT
        *,
        NOT EXISTS (SELECT 1 FROM sqlserver_trades t WHERE t.trade_id = s.trade_id) AS missing,
        EXISTS (
            SELECT 1 FROM sqlserver_trades t WHERE t.trade_id = s.trade_id AND t.amount <> s.amount
        ) AS mismatched
    FROM oracle_trades s
)
SELECT
    ['DESK_COMMODITY', 'DESK', 'COMMODITY', 'TOTAL'][grouping(desk_id, commodity_code) + 1]
        AS grain,
    desk_id,
    commodity_code,
    count(*) AS source_rows,
    count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (mismatched) AS mismatched_rows,
    coalesce(sum(abs(amount)) FILTER (missing OR mismatched), 0) AS broken_amount,
    (missing_rows + mismatched_rows) / source_rows AS break_rate
FROM flagged
GROUP BY CUBE (desk_id, commodity_code)
HAVING source_rows > 0
