WITH RECURSIVE documents AS (
    SELECT
        *,
        if(json_type(TRY_CAST(metadata_json AS JSON)) = 'OBJECT', metadata_json, NULL) AS doc
    FROM trades_with_json
),
links AS (
    SELECT trade_ref, min(replaces ->> '$') AS replaces_ref
    FROM (
        SELECT
            trade_ref,
            (SELECT last(value ORDER BY id) FROM json_each(doc) WHERE key = 'replaces_ref')
                AS replaces
        FROM documents
    )
    WHERE trade_ref IS NOT NULL AND json_type(replaces) = 'VARCHAR'
    GROUP BY trade_ref
),
walks AS (
    SELECT trade_ref, replaces_ref AS reached, [trade_ref] AS passed FROM links
    UNION ALL
    SELECT w.trade_ref, l.replaces_ref, list_append(w.passed, w.reached)
    FROM walks w JOIN links l ON l.trade_ref = w.reached
    WHERE NOT list_contains(w.passed, w.reached)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT trade_ref FROM links))
SELECT
    trade_ref,
    reached AS original_ref,
    len(passed)::INTEGER AS depth,
    CASE
        WHEN reached IS NULL THEN 'LOOP'
        WHEN reached IN (SELECT trade_ref FROM trades_with_json) THEN 'TRACED'
        ELSE 'LOST_ORIGINAL'
    END AS outcome
FROM links LEFT JOIN ends USING (trade_ref)
