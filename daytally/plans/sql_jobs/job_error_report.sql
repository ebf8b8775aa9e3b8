WITH errors AS (
    SELECT DISTINCT run_id, job_id, written_at, try_cast(result AS JSON) AS doc
    FROM job_results
    WHERE rowid = '1'
),
left_behind AS (
    SELECT run_id, count(DISTINCT rowid) AS other_rows
    FROM job_results
    WHERE rowid <> '1'
    GROUP BY run_id
)
SELECT
    if(json_type(doc, '$.error') = 'VARCHAR', split_part(doc ->> '$.error', ':', 1), NULL) AS kind,
    count(*) AS failures,
    count(DISTINCT job_id) AS jobs,
    coalesce(sum(other_rows), 0)::BIGINT AS partial_rows,
    max(written_at) AS last_failure
FROM errors
LEFT JOIN left_behind USING (run_id)
GROUP BY kind
