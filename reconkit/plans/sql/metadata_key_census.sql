WITH documents AS (
    SELECT
        *,
        if(json_type(TRY_CAST(metadata_json AS JSON)) = 'OBJECT', metadata_json, NULL) AS doc
    FROM trades_with_json
),
numbered AS (SELECT *, row_number() OVER () AS row_no FROM documents),
entries AS (
    SELECT loaded_at, e.key AS key_name, last(e.type ORDER BY e.id) AS kind
    FROM numbered, LATERAL json_each(doc) e
    GROUP BY row_no, loaded_at, key_name
)
SELECT
    key_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS row_count,
    min(loaded_at) AS first_seen,
    max(loaded_at) AS last_seen,
    key_name IN ('counterparty', 'settlement_date', 'currency', 'broker_id') AS is_declared
FROM entries
GROUP BY ALL
