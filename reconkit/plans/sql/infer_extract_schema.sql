WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM extract_lines
),
header_fields AS (
    SELECT
        file_id,
        generate_subscripts(fields, 1)::INTEGER AS column_no,
        unnest(fields) AS column_name,
        len(fields) AS width
    FROM split
    WHERE line_no = 1 AND line_text <> ''
),
cells AS (
    SELECT h.*, nullif(r.fields[column_no], '') AS v
    FROM header_fields h LEFT JOIN (FROM split WHERE line_no <> 1 AND line_text <> '') r
        ON r.file_id = h.file_id AND len(r.fields) = h.width
),
fits AS (
    SELECT
        *,
        regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS INTEGER) IS NOT NULL AS is_int,
        regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
        length(v) = 10 AND TRY_CAST(v AS DATE)::VARCHAR = v AS is_date,
        length(v) = 19 AND TRY_CAST(v AS TIMESTAMP)::VARCHAR = v AS is_time,
        lower(v) IN ('true', 'false') AS is_boolean
    FROM cells
)
SELECT
    file_id,
    column_no,
    column_name,
    count(v) AS filled_values,
    CASE filled_values
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (is_int) THEN 'int'
        WHEN count(*) FILTER (is_bigint) THEN 'bigint'
        WHEN count(*) FILTER (is_double) THEN 'double'
        WHEN count(*) FILTER (is_date) THEN 'date'
        WHEN count(*) FILTER (is_date OR is_time) THEN 'timestamp'
        WHEN count(*) FILTER (is_boolean) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM fits
GROUP BY file_id, column_no, column_name
