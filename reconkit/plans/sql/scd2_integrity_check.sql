WITH periods AS (
    SELECT
        *,
        max(coalesce(valid_to, 'infinity')) OVER (
            PARTITION BY trade_id ORDER BY valid_from
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM current_trades
    WHERE valid_to IS NULL OR valid_to > valid_from
),
violations AS (
    SELECT trade_id, 'MULTIPLE_CURRENT' AS violation
    FROM current_trades WHERE is_current GROUP BY trade_id HAVING count(*) > 1
    UNION
    SELECT trade_id, 'CURRENT_WITH_END'
    FROM current_trades WHERE is_current AND valid_to IS NOT NULL
    UNION
    SELECT trade_id, 'CLOSED_WITHOUT_END'
    FROM current_trades WHERE NOT is_current AND valid_to IS NULL
    UNION
    SELECT trade_id, 'ENDS_BEFORE_START' FROM current_trades WHERE valid_to < valid_from
    UNION
    SELECT trade_id, 'OVERLAP' FROM periods WHERE valid_from < covered_until
    UNION
    SELECT trade_id, 'GAP' FROM periods WHERE valid_from > covered_until
)
SELECT trade_id, violation, count(*) AS version_count
FROM violations JOIN current_trades USING (trade_id)
GROUP BY ALL
