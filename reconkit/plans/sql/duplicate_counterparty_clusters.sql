WITH RECURSIVE firms AS (
    SELECT DISTINCT
        counterparty,
        country,
        regexp_replace(upper(legal_name), '[^\p{L}\p{Nd}]', '', 'g') AS name
    FROM counterparties
    WHERE system_name = 'oracle' AND name <> ''
),
-- DuckDB counts edits in bytes, so each character is first given a one-byte stand-in.
with_alphabet AS (
    SELECT *, (SELECT list_distinct(split(string_agg(name, ''), '')) FROM firms) AS alphabet
    FROM firms
),
recoded AS (
    SELECT
        counterparty,
        country,
        array_to_string([chr(list_position(alphabet, c)) FOR c IN split(name, '')], '') AS name
    FROM with_alphabet
),
links AS (
    SELECT a.counterparty, b.counterparty AS other
    FROM recoded a JOIN recoded b USING (country)
    WHERE levenshtein(a.name, b.name) <= 1
),
connected AS (
    SELECT * FROM links
    UNION
    SELECT c.counterparty, l.other FROM connected c JOIN links l ON l.counterparty = c.other
)
SELECT counterparty, min(other) AS master_counterparty, count(*) AS cluster_size
FROM connected
GROUP BY counterparty
HAVING cluster_size > 1
