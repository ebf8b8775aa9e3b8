WITH requests AS (
    SELECT DISTINCT
        * EXCLUDE (sum_for),
        CASE
            WHEN sum_for IS NULL THEN started_at::DATE - 1
            WHEN regexp_full_match(sum_for, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sum_for >= '0001'
            THEN try_cast(sum_for AS DATE)
        END AS sum_for
    FROM job_runs
    WHERE job_path IN ('/job/dealsummary', '/job/refsummary', '/job/usersummary')
),
calendar AS (
    SELECT range(min(started_at)::DATE - 1, max(started_at)::DATE, INTERVAL 1 DAY) AS days
    FROM job_runs
),
due AS (
    SELECT job_path, unnest((SELECT days FROM calendar))::DATE AS sum_for
    FROM unnest(['/job/dealsummary', '/job/refsummary', '/job/usersummary']) AS jobs (job_path)
)
SELECT
    job_path,
    sum_for,
    count(finished_at) AS failed_runs,
    count(run_id) - count(finished_at) AS stopped_runs
FROM due
LEFT JOIN requests USING (job_path, sum_for)
GROUP BY job_path, sum_for
HAVING count(finished_at) FILTER (error_text IS NULL) = 0
