SELECT
    desk_id,
    row_number() OVER (PARTITION BY desk_id ORDER BY sha256(trade_id::VARCHAR))::INTEGER AS draw_no,
    trade_id,
    count(*) OVER (PARTITION BY desk_id) AS desk_trades,
    EXISTS (SELECT 1 FROM sqlserver_trades t WHERE t.trade_id = s.trade_id) AS in_target
FROM (SELECT DISTINCT desk_id, trade_id FROM oracle_trades) s
QUALIFY draw_no <= 25
