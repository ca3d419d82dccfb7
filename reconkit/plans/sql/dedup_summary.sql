SELECT
    coalesce(sum(copies), 0)::BIGINT AS original_rows,
    count(*) AS deduped_rows,
    original_rows - deduped_rows AS removed_rows,
    count(*) FILTER (copies > 1) AS duplicated_ids,
    coalesce(max(copies), 0) AS most_copies
FROM (SELECT count(*) AS copies FROM sqlserver_trades GROUP BY trade_id)
