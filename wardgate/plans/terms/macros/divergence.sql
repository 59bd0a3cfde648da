-- Of a table of numbers x on two sides, each topic's counts, means and Kullback-Leibler divergence.
(
    WITH bins AS (
        SELECT topic, min(x) AS lo, max(x) AS hi, unnest(range(20)) AS bin_no,
            count(*) FILTER (is_base) AS base_numbers, count(*) FILTER (NOT is_base) AS other_numbers,
            avg(x) FILTER (is_base) AS base_mean, avg(x) FILTER (NOT is_base) AS other_mean
        FROM $1 GROUP BY topic HAVING base_numbers >= 10 AND other_numbers >= 10
    ), densities AS (
        SELECT bins.*, 1e-9 + count(*) FILTER (is_base) / base_numbers / ((hi - lo) / 20) AS p,
            1e-9 + count(*) FILTER (NOT is_base) / other_numbers / ((hi - lo) / 20) AS q
        FROM bins LEFT JOIN $1 n ON n.topic = bins.topic AND least(19, floor((x - lo) / (hi - lo) * 20)) = bin_no
        GROUP BY bins.topic, lo, hi, bin_no, base_numbers, other_numbers, base_mean, other_mean
    ), scaled AS (
        SELECT * REPLACE (p / sum(p) OVER (PARTITION BY topic) AS p, q / sum(q) OVER (PARTITION BY topic) AS q)
        FROM densities
    )
    SELECT topic, base_numbers, other_numbers, base_mean, other_mean,
        sum(if(lo = hi, 0, p * ln(p / q))) AS kl_divergence
    FROM scaled GROUP BY ALL
)
