WITH files AS (
    SELECT
        file_id,
        min(file_name) AS file_name,
        min(delivered_at) AS delivered_at,
        count(*) AS line_count,
        list({'line_no': line_no, 'line_text': line_text} ORDER BY line_no) AS content
    FROM extract_lines
    GROUP BY file_id
)
SELECT
    * EXCLUDE (content),
    lag(file_id) OVER same_name AS previous_file_id,
    CASE
        WHEN previous_file_id IS NULL THEN 'FIRST'
        WHEN content = lag(content) OVER same_name THEN 'IDENTICAL'
        ELSE 'CHANGED'
    END AS verdict,
    lead(file_id) OVER same_name IS NULL AS is_latest
FROM files
WINDOW same_name AS (PARTITION BY file_name ORDER BY delivered_at, file_id)
