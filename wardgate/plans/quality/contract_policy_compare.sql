SELECT source_id, policy, count(*) FILTER (found = []) AS accepted_rows,
    count(*) FILTER (found != [] AND policy != 'REJECT') AS quarantined_rows,
    count(*) FILTER (found != [] AND policy = 'REJECT') AS rejected_rows,
    sum(len(found))::BIGINT AS violation_count,
    count(*) FILTER (found = [] AND own_errors != []) AS newly_accepted,
    count(*) FILTER (found != [] AND own_errors = []) AS newly_failed
FROM (
    SELECT source_id, own_errors, unnest(['AUTO_COERCE', 'QUARANTINE', 'REJECT']) AS policy,
        unnest([errors, raw_errors, raw_errors]) AS found
    FROM checked_rows
)
GROUP BY source_id, policy
