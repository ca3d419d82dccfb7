WITH gaps AS (
    SELECT
        *,
        updated_at > lag(updated_at) OVER (PARTITION BY trade_id ORDER BY updated_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM trade_history
    WHERE updated_at IS NOT NULL
),
sessions AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY trade_id ORDER BY updated_at) AS session_no
    FROM gaps
)
SELECT
    trade_id,
    min(updated_at) AS started_at,
    max(updated_at) AS ended_at,
    count(*) AS version_count
FROM sessions
GROUP BY trade_id, session_no
HAVING version_count > 3
