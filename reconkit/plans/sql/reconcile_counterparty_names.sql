WITH pairs AS (
    SELECT DISTINCT counterparty, s.legal_name AS oracle_name, t.legal_name AS sqlserver_name
    FROM counterparties s JOIN counterparties t USING (counterparty)
    WHERE s.system_name = 'oracle' AND t.system_name = 'sqlserver'
        AND s.legal_name IS DISTINCT FROM t.legal_name
)
SELECT
    *,
    CASE
        WHEN oracle_name IS NULL OR sqlserver_name IS NULL THEN 'NULL_NAME'
        WHEN trim(oracle_name, ' ') = trim(sqlserver_name, ' ') THEN 'PADDING'
        WHEN upper(oracle_name) = upper(sqlserver_name) THEN 'CASE'
        WHEN starts_with(oracle_name, sqlserver_name) THEN 'TRUNCATED'
        WHEN regexp_replace(oracle_name, '\?|[^[:ascii:]]', '', 'g')
            = regexp_replace(sqlserver_name, '\?|[^[:ascii:]]', '', 'g') THEN 'ENCODING'
        ELSE 'OTHER'
    END AS damage
FROM pairs
