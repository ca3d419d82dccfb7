WITH loads AS (
    SELECT trade_id, amount, true AS in_source FROM oracle_trades
    UNION ALL
    SELECT trade_id, amount, false FROM sqlserver_trades WHERE trade_id IS NOT NULL
),
sized AS (SELECT *, unnest([65536, 4096, 256, 16])::BIGINT AS block_size FROM loads)
SELECT
    block_size,
    trade_id - (trade_id % block_size + block_size) % block_size AS block_start,
    count(*) FILTER (in_source) AS oracle_rows,
    count(*) FILTER (NOT in_source) AS sqlserver_rows
FROM sized
GROUP BY block_size, block_start
HAVING list_sort(list(concat(trade_id, ':', amount)) FILTER (in_source))
    IS DISTINCT FROM list_sort(list(concat(trade_id, ':', amount)) FILTER (NOT in_source))
