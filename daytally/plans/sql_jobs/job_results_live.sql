WITH expiring AS (
    SELECT DISTINCT *, written_at + to_seconds(coalesce(ttl, 2592000)) AS expires_at
    FROM job_results
)
SELECT run_id, rowid, job_id, datetime, result, expires_at
FROM expiring
WHERE expires_at > TIMESTAMP '2015-04-01'
