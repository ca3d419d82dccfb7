WITH texts AS (
    SELECT DISTINCT
        *,
        trim(trade_id, ' ') AS i,
        trim(amount, ' ') AS a,
        trim(trade_date, ' ') AS d,
        upper(trim(commodity, ' ')) AS spelling,
        '(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?)'
            AS number
    FROM dirty_trades
),
typed AS (
    SELECT
        CASE WHEN regexp_full_match(i, '[+-]?\d+') THEN TRY_CAST(i AS BIGINT) END AS trade_id,
        CASE
            WHEN regexp_full_match(a, '[+-]?' || number)
                THEN TRY_CAST(replace(a, ',', '') AS DECIMAL(18, 2))
            WHEN regexp_full_match(a, '\(' || number || '\)')
                THEN -TRY_CAST(replace(a[2:-2], ',', '') AS DECIMAL(18, 2))
        END AS amount,
        CASE WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}')
            AND NOT contains(d, '0000')
            THEN try_strptime(d, ['%Y-%m-%d', '%d/%m/%Y', '%d-%b-%Y'])::DATE
        END AS trade_date,
        desk_id,
        spelling
    FROM texts
),
pairs AS (
    SELECT
        spelling,
        commodity_code,
        upper(trim(commodity_name, ' ')) AS name,
        list_distinct(string_split(spelling || name, '')) AS alphabet
    FROM (SELECT DISTINCT spelling FROM texts WHERE spelling <> '')
    JOIN commodity_ref ON abs(length(spelling) - length(trim(commodity_name, ' '))) <= 1
),
-- DuckDB counts edits in bytes, so each character of a pair is first given a one-byte stand-in.
codes AS (
    SELECT
        spelling,
        commodity_code,
        levenshtein(
            array_to_string([chr(list_position(alphabet, c)) FOR c IN split(spelling, '')], ''),
            array_to_string([chr(list_position(alphabet, c)) FOR c IN split(name, '')], '')
        )::INTEGER AS edits
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edits, commodity_code) = 1
)
SELECT
    trade_id,
    commodity_code,
    amount,
    trade_date,
    desk_id,
    count(*) AS variants,
    min(edits) AS name_edits
FROM typed JOIN codes USING (spelling)
WHERE edits <= 1 AND trade_id IS NOT NULL AND amount IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
