SELECT dataset, column_name, null_pct, empty_string_count, none_literal_count
FROM source_profile
WHERE flagged
