SELECT source_id, split_part(label, ':', 1) AS column_name, split_part(label, ':', 2) AS error_type,
    count(*) AS violation_count, count(*) / any_value(total) AS row_share,
    count(*) FILTER (len(own_errors) = 1) AS sole_cause_count
FROM (SELECT *, count(*) OVER (PARTITION BY source_id) AS total FROM checked_rows), unnest(own_errors) e(label)
GROUP BY source_id, label
