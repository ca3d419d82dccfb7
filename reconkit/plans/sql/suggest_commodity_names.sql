WITH known AS (
    SELECT commodity_code, upper(trim(commodity_name, ' ')) AS name
    FROM commodity_ref
    WHERE commodity_name IS NOT NULL
),
spellings AS (
    SELECT upper(trim(commodity, ' ')) AS spelling, count(*) AS row_count
    FROM dirty_trades
    WHERE spelling <> '' AND spelling NOT IN (SELECT name FROM known)
    GROUP BY ALL
),
pairs AS (
    SELECT *, list_distinct(string_split(spelling || name, '')) AS alphabet
    FROM spellings JOIN known ON abs(length(spelling) - length(name)) <= 2
),
-- DuckDB counts edits in bytes, so each character of a pair is first given a one-byte stand-in.
distances AS (
    SELECT
        spelling,
        commodity_code,
        levenshtein(
            array_to_string([chr(list_position(alphabet, c)) FOR c IN split(spelling, '')], ''),
            array_to_string([chr(list_position(alphabet, c)) FOR c IN split(name, '')], '')
        )::INTEGER AS distance
    FROM pairs
),
nearest AS (
    SELECT * FROM distances
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, commodity_code) = 1
)
SELECT spelling, row_count, commodity_code AS suggested_code, distance
FROM spellings LEFT JOIN nearest USING (spelling)
