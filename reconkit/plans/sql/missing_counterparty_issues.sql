WITH documents AS (
    SELECT
        *,
        if(json_type(TRY_CAST(metadata_json AS JSON)) = 'OBJECT', metadata_json, NULL) AS doc
    FROM trades_with_json
)
SELECT
    * EXCLUDE (doc),
    CASE
        WHEN coalesce(metadata_json, '') = '' THEN 'NO_METADATA'
        WHEN doc IS NULL THEN 'MALFORMED'
        ELSE 'MISSING_COUNTERPARTY'
    END AS reason
FROM documents
WHERE (SELECT last(value ->> '$' ORDER BY id) FROM json_each(doc) WHERE key = 'counterparty')
    IS NULL
