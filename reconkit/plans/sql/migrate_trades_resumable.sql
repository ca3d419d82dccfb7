SELECT
    date_trunc('month', trade_date)::DATE AS trade_month,
    count(*) AS row_count,
    count(DISTINCT trade_id) AS trade_count,
    coalesce(sum(amount), 0) AS total_amount
FROM (SELECT DISTINCT * FROM oracle_trades)
GROUP BY trade_month
