WITH loads AS (
    SELECT commodity_code, desk_id, direction, amount, true AS in_source FROM oracle_trades
    UNION ALL
    SELECT commodity_code, desk_id, direction, amount, false FROM sqlserver_trades
),
signed AS (SELECT *, CASE WHEN direction = 'BUY' THEN amount ELSE -amount END AS net FROM loads)
SELECT
    commodity_code,
    desk_id,
    coalesce(sum(net) FILTER (in_source), 0) AS oracle_net,
    coalesce(sum(net) FILTER (NOT in_source), 0) AS sqlserver_net,
    sqlserver_net - oracle_net AS net_shift,
    CASE
        WHEN oracle_net > 50000 AND sqlserver_net <= 50000 THEN 'BREACH_HIDDEN'
        WHEN oracle_net <= 50000 AND sqlserver_net > 50000 THEN 'FALSE_BREACH'
        ELSE 'NONE'
    END AS effect
FROM signed
GROUP BY commodity_code, desk_id
HAVING net_shift <> 0
