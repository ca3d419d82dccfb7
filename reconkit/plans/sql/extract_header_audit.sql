WITH files AS (
    SELECT
        file_id,
        coalesce(
            string_split(lower(max(line_text) FILTER (line_no = 1 AND line_text <> '')), ','), []
        )
            AS names,
        [
            'trade_id', 'trade_ref', 'commodity', 'commodity_code', 'amount', 'direction',
            'desk_id', 'trade_date', 'status', 'loaded_at'
        ] AS expected,
        count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM extract_lines
    GROUP BY file_id
)
SELECT
    file_id,
    coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(names, n)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([n FOR n IN names IF NOT list_contains(expected, n)], ','), '')
        AS extra_columns,
    data_lines,
    CASE
        WHEN len(names) = 0 THEN 'NO_HEADER'
        WHEN names = expected THEN 'OK'
        WHEN list_sort(names) = list_sort(expected) THEN 'REORDERED'
        ELSE 'DRIFTED'
    END AS verdict
FROM files
