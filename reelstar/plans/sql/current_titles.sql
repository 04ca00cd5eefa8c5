SELECT * FROM title_history_merge WHERE is_current
