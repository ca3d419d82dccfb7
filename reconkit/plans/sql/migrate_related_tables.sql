WITH RECURSIVE
trades AS (
    SELECT
        trade_id,
        count(*) OVER (PARTITION BY trade_id) AS copies,
        commodity_code IS NOT NULL
            AND commodity_code NOT IN (SELECT commodity_code FROM commodity_ref) AS orphan
    FROM oracle_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST
    ) = 1
),
holdings AS (
    SELECT
        count(*) AS copies,
        commodity_code IS NOT NULL
            AND commodity_code NOT IN (SELECT commodity_code FROM commodity_ref) AS orphan
    FROM positions
    WHERE system_name = 'oracle'
    GROUP BY book_id, commodity_code, position_date
),
first_firms AS (
    SELECT counterparty, parent_counterparty, count(*) OVER (PARTITION BY counterparty) AS copies
    FROM counterparties
    WHERE system_name = 'oracle'
    QUALIFY row_number() OVER (
        PARTITION BY counterparty
        ORDER BY legal_name NULLS FIRST, country NULLS FIRST, parent_counterparty NULLS FIRST
    ) = 1
),
firms AS (
    SELECT
        *,
        parent_counterparty IS NOT NULL
            AND parent_counterparty NOT IN (SELECT counterparty FROM first_firms) AS orphan
    FROM first_firms
),
held_firms AS (
    SELECT counterparty FROM firms WHERE orphan
    UNION
    SELECT firms.counterparty
    FROM firms JOIN held_firms ON parent_counterparty = held_firms.counterparty
),
payments AS (
    SELECT trade_id, counterparty, count(*) OVER (PARTITION BY settlement_id) AS copies
    FROM settlements
    WHERE system_name = 'oracle'
    QUALIFY row_number() OVER (
        PARTITION BY settlement_id ORDER BY trade_id NULLS FIRST, counterparty NULLS FIRST
    ) = 1
),
kept (table_name, copies, orphan, leads_to_orphan) AS (
    SELECT 'trades', copies, orphan, false FROM trades
    UNION ALL
    SELECT 'positions', copies, orphan, false FROM holdings
    UNION ALL
    SELECT 'counterparties', copies, orphan, counterparty IN (FROM held_firms) FROM firms
    UNION ALL
    SELECT
        'settlements',
        copies,
        (trade_id IS NOT NULL AND trade_id NOT IN (SELECT trade_id FROM trades))
            OR (counterparty IS NOT NULL AND counterparty NOT IN (SELECT counterparty FROM firms)),
        coalesce(
            trade_id IN (SELECT trade_id FROM trades WHERE orphan)
                OR counterparty IN (FROM held_firms),
            false
        )
    FROM payments
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS source_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(*) FILTER (leads_to_orphan AND NOT orphan) AS blocked_rows,
    count(*) FILTER (NOT leads_to_orphan AND NOT orphan) AS loaded_rows
FROM (VALUES ('trades'), ('positions'), ('settlements'), ('counterparties')) names (table_name)
LEFT JOIN kept USING (table_name)
GROUP BY table_name
