WITH trades AS (
    SELECT * FROM oracle_trades
    WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
            commodity_code NULLS FIRST, amount NULLS FIRST, direction NULLS FIRST,
            desk_id NULLS FIRST, trade_date NULLS FIRST, status NULLS FIRST
    ) = 1
),
documents AS (
    SELECT
        *,
        if(json_type(TRY_CAST(metadata_json AS JSON)) = 'OBJECT', metadata_json, NULL) AS doc
    FROM trades_with_json
),
latest AS (
    SELECT
        trade_id,
        (SELECT last(value ->> '$' ORDER BY id) FROM json_each(doc) WHERE key = 'counterparty')
            AS counterparty,
        (SELECT last(value ->> '$' ORDER BY id) FROM json_each(doc) WHERE key = 'currency')
            AS currency
    FROM documents
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY loaded_at DESC NULLS LAST, metadata_json DESC NULLS LAST
    ) = 1
)
SELECT
    counterparty,
    currency,
    count(*) AS trade_count,
    coalesce(sum(abs(amount)), 0) AS gross_amount,
    coalesce(sum(CASE WHEN direction = 'BUY' THEN amount ELSE -amount END), 0) AS net_amount
FROM trades LEFT JOIN latest USING (trade_id)
GROUP BY ALL
