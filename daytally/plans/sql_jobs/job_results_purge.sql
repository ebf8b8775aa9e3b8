WITH expiring AS (
    SELECT DISTINCT *, written_at + to_seconds(coalesce(ttl, 2592000)) AS expires_at
    FROM job_results
)
SELECT
    job_id,
    datetime,
    count(*) FILTER (expires_at <= TIMESTAMP '2015-04-01') AS purged_rows,
    count(*) FILTER (expires_at > TIMESTAMP '2015-04-01') AS kept_rows,
    min(expires_at) FILTER (expires_at > TIMESTAMP '2015-04-01') AS next_expiry
FROM expiring
GROUP BY job_id, datetime
