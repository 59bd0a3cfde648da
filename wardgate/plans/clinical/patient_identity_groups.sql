WITH RECURSIVE corrections AS (
    SELECT @text(before_row.patient_id) AS a, state.patient_id AS b FROM encounter_log WHERE operation = 'UPDATE'
), links AS (
    SELECT a, b FROM corrections WHERE a != b UNION SELECT b, a FROM corrections WHERE a != b
), reach(a, b) AS (
    SELECT a, a FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS patient_id, min(b) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.a = reach.a) AS link_count
FROM reach
GROUP BY a
