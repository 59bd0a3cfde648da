WITH numbers AS (
    SELECT column_name, @number(cell) AS x
    FROM simulated_vitals_stream UNPIVOT (cell FOR column_name IN (heart_rate, respiratory_rate, spo2, sbp, dbp))
), bins AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
        (hi - lo) / 20 AS width, count(x) AS total, unnest(range(20))::INTEGER AS bin_no
    FROM numbers WHERE x IS NOT NULL GROUP BY column_name
)
SELECT column_name, bin_no, lo + bin_no * width AS bin_low, lo + (bin_no + 1) * width AS bin_high,
    count(x) FILTER (least(19, floor((x - lo) / (hi - lo) * 20)) = bin_no) AS value_count,
    value_count / width / total AS density
FROM bins JOIN numbers USING (column_name)
GROUP BY column_name, bin_no, lo, width, total
