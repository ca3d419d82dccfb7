WITH RECURSIVE owners AS (
    SELECT counterparty, min(parent_counterparty) AS parent
    FROM counterparties
    WHERE system_name = 'oracle' AND parent_counterparty IS NOT NULL
    GROUP BY counterparty
),
payments AS (SELECT * FROM settlements WHERE system_name = 'oracle'),
walks AS (
    SELECT counterparty, counterparty AS reached FROM payments
    UNION
    SELECT w.counterparty, o.parent FROM walks w JOIN owners o ON o.counterparty = w.reached
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT counterparty FROM owners))
SELECT
    reached AS ultimate_parent,
    currency,
    count(DISTINCT counterparty) AS firm_count,
    count(*) AS payment_count,
    coalesce(sum(amount), 0) AS total_amount
FROM payments LEFT JOIN ends USING (counterparty)
GROUP BY ALL
