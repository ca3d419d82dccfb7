SELECT * FROM trades_with_json
