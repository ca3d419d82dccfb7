WITH source_trades AS (SELECT * EXCLUDE (loaded_at) FROM oracle_trades),
target_trades AS (SELECT * EXCLUDE (loaded_at) FROM sqlserver_trades),
source_positions AS (
    SELECT * EXCLUDE (system_name) FROM positions WHERE system_name = 'oracle'
),
target_positions AS (
    SELECT * EXCLUDE (system_name) FROM positions WHERE system_name = 'sqlserver'
),
source_settlements AS (
    SELECT * EXCLUDE (system_name) FROM settlements WHERE system_name = 'oracle'
),
target_settlements AS (
    SELECT * EXCLUDE (system_name) FROM settlements WHERE system_name = 'sqlserver'
),
source_counterparties AS (
    SELECT * EXCLUDE (system_name) FROM counterparties WHERE system_name = 'oracle'
),
target_counterparties AS (
    SELECT * EXCLUDE (system_name) FROM counterparties WHERE system_name = 'sqlserver'
),
counts (table_name, matched_rows, only_in_oracle, only_in_sqlserver) AS (
    SELECT
        'trades',
        (SELECT count(*) FROM (FROM source_trades INTERSECT ALL FROM target_trades)),
        (SELECT count(*) FROM (FROM source_trades EXCEPT ALL FROM target_trades)),
        (SELECT count(*) FROM (FROM target_trades EXCEPT ALL FROM source_trades))
    UNION ALL
    SELECT
        'positions',
        (SELECT count(*) FROM (FROM source_positions INTERSECT ALL FROM target_positions)),
        (SELECT count(*) FROM (FROM source_positions EXCEPT ALL FROM target_positions)),
        (SELECT count(*) FROM (FROM target_positions EXCEPT ALL FROM source_positions))
    UNION ALL
    SELECT
        'settlements',
        (SELECT count(*) FROM (FROM source_settlements INTERSECT ALL FROM target_settlements)),
        (SELECT count(*) FROM (FROM source_settlements EXCEPT ALL FROM target_settlements)),
        (SELECT count(*) FROM (FROM target_settlements EXCEPT ALL FROM source_settlements))
    UNION ALL
    SELECT
        'counterparties',
        (SELECT count(*)
            FROM (FROM source_counterparties INTERSECT ALL FROM target_counterparties)),
        (SELECT count(*) FROM (FROM source_counterparties EXCEPT ALL FROM target_counterparties)),
        (SELECT count(*) FROM (FROM target_counterparties EXCEPT ALL FROM source_counterparties))
)
SELECT *, if(only_in_oracle + only_in_sqlserver = 0, 'PASS', 'FAIL') AS status FROM counts
