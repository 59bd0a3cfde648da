WITH numbers AS (
    SELECT struct_pack(column_name, month_start := (date_trunc('month', event_timestamp) + to_months(lag))::DATE)
        AS topic, lag = 0 AS is_base, x
    FROM (SELECT *, unnest([0, 1]) AS lag FROM accepted_readings)
        UNPIVOT (x FOR column_name IN (heart_rate, respiratory_rate, spo2, sbp, dbp))
)
SELECT topic.*, base_numbers AS value_count, other_numbers AS previous_count, base_mean AS mean_value,
    other_mean AS previous_mean, kl_divergence
FROM @divergence(numbers)
