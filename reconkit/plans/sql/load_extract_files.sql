WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM extract_lines
),
headers AS (SELECT file_id, [lower(f) FOR f IN fields] AS names FROM split WHERE line_no = 1),
texts AS (
    SELECT
        file_id,
        line_no,
        nullif(fields[list_position(names, 'trade_id')], '') AS trade_id,
        nullif(fields[list_position(names, 'trade_ref')], '') AS trade_ref,
        nullif(fields[list_position(names, 'commodity')], '') AS commodity,
        nullif(fields[list_position(names, 'commodity_code')], '') AS commodity_code,
        nullif(fields[list_position(names, 'amount')], '') AS amount,
        nullif(fields[list_position(names, 'direction')], '') AS direction,
        nullif(fields[list_position(names, 'desk_id')], '') AS desk_id,
        nullif(fields[list_position(names, 'trade_date')], '') AS trade_date,
        nullif(fields[list_position(names, 'status')], '') AS status,
        nullif(fields[list_position(names, 'loaded_at')], '') AS loaded_at
    FROM split JOIN headers USING (file_id)
    WHERE line_no <> 1 AND line_text <> '' AND len(fields) = len(names)
)
SELECT * REPLACE (
    TRY_CAST(trade_id AS BIGINT) AS trade_id,
    TRY_CAST(amount AS DECIMAL(18, 2)) AS amount,
    TRY_CAST(trade_date AS DATE) AS trade_date,
    TRY_CAST(loaded_at AS TIMESTAMP) AS loaded_at
)
FROM texts
WHERE (trade_id IS NULL OR regexp_full_match(trade_id, '[+-]?\d+')
        AND TRY_CAST(trade_id AS BIGINT) IS NOT NULL)
    AND (amount IS NULL OR regexp_full_match(amount, '[+-]?\d+(\.\d{0,2})?')
        AND TRY_CAST(amount AS DECIMAL(18, 2)) IS NOT NULL)
    AND (trade_date IS NULL OR regexp_full_match(trade_date, '\d{4}-\d\d-\d\d')
        AND TRY_CAST(trade_date AS DATE)::VARCHAR = trade_date)
    AND (loaded_at IS NULL OR regexp_full_match(loaded_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND TRY_CAST(loaded_at AS TIMESTAMP)::VARCHAR = loaded_at)
