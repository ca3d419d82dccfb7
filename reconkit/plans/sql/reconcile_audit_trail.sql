WITH booked AS (
    SELECT * FROM oracle_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY loaded_at DESC NULLS LAST, trade_ref DESC NULLS LAST, commodity DESC NULLS LAST,
            commodity_code DESC NULLS LAST, amount DESC NULLS LAST, direction DESC NULLS LAST,
            desk_id DESC NULLS LAST, trade_date DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
),
audited AS (
    SELECT *, count(*) OVER (PARTITION BY trade_id) AS version_count
    FROM trade_history
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY updated_at DESC NULLS LAST, trade_ref DESC NULLS LAST, amount DESC NULLS LAST,
            status DESC NULLS LAST
    ) = 1
)
SELECT
    trade_id,
    b.amount,
    b.status,
    a.amount AS audit_amount,
    a.status AS audit_status,
    coalesce(a.version_count, 0) AS version_count,
    CASE
        WHEN a.trade_id IS NULL THEN 'NO_VERSIONS'
        WHEN b.trade_id IS NULL THEN 'NO_TRADE'
        WHEN b.amount IS DISTINCT FROM a.amount AND b.status IS DISTINCT FROM a.status
            THEN 'AMOUNT_AND_STATUS'
        WHEN b.amount IS DISTINCT FROM a.amount THEN 'AMOUNT'
        WHEN b.status IS DISTINCT FROM a.status THEN 'STATUS'
    END AS finding
FROM booked b FULL JOIN audited a USING (trade_id)
WHERE finding IS NOT NULL
