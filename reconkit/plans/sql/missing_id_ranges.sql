WITH ids AS (
    SELECT trade_id, row_number() OVER (ORDER BY trade_id) AS place
    FROM (SELECT DISTINCT trade_id FROM oracle_trades)
),
missing AS (
    SELECT trade_id, place - row_number() OVER (ORDER BY trade_id) AS run
    FROM ids ANTI JOIN sqlserver_trades USING (trade_id)
)
SELECT min(trade_id) AS first_id, max(trade_id) AS last_id, count(*) AS trade_count
FROM missing
GROUP BY run
