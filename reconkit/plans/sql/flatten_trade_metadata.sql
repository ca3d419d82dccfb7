WITH documents AS (
    SELECT
        *,
        if(json_type(TRY_CAST(metadata_json AS JSON)) = 'OBJECT', metadata_json, NULL) AS doc
    FROM trades_with_json
),
flattened AS (
    SELECT
        trade_id,
        trade_ref,
        (SELECT last(value ->> '$' ORDER BY id) FROM json_each(doc) WHERE key = 'counterparty')
            AS counterparty,
        (SELECT last(value ->> '$' ORDER BY id) FROM json_each(doc) WHERE key = 'settlement_date')
            AS settlement_date,
        (SELECT last(value ->> '$' ORDER BY id) FROM json_each(doc) WHERE key = 'currency')
            AS currency,
        (SELECT last(value ->> '$' ORDER BY id) FROM json_each(doc) WHERE key = 'broker_id')
            AS broker_id,
        loaded_at
    FROM documents
)
SELECT *, if(counterparty IS NULL, 'MISSING_COUNTERPARTY', 'OK') AS data_quality_flag
FROM flattened
