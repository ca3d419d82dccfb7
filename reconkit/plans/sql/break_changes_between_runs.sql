WITH runs (run, run_at) AS (
    VALUES ('previous', TIMESTAMP '2023-11-29 12:00'), ('current', TIMESTAMP '2023-11-30 12:00')
),
loads AS (
    SELECT 'source' AS side, * FROM oracle_trades
    UNION ALL
    SELECT 'target' AS side, * FROM sqlserver_trades
),
seen AS (
    SELECT * FROM loads JOIN runs ON loaded_at IS NULL OR loaded_at <= run_at
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run, side, trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST
    ) = 1
),
breaks AS (
    SELECT
        run,
        trade_id,
        CASE
            WHEN t.side IS NULL THEN 'MISSING'
            WHEN s.side IS NULL THEN 'UNEXPECTED'
            WHEN s.amount IS DISTINCT FROM t.amount THEN 'MISMATCH'
        END AS kind
    FROM (FROM seen WHERE side = 'source') s
    FULL JOIN (FROM seen WHERE side = 'target') t USING (run, trade_id)
    WHERE kind IS NOT NULL
)
SELECT
    trade_id,
    max(kind) FILTER (run = 'previous') AS previous_break,
    max(kind) FILTER (run = 'current') AS current_break,
    CASE
        WHEN previous_break IS NULL THEN 'NEW'
        WHEN current_break IS NULL THEN 'CLEARED'
        WHEN previous_break = current_break THEN 'PERSISTING'
        ELSE 'CHANGED'
    END AS change
FROM breaks
GROUP BY trade_id
