-- How each job fared on each day: its runs, how many failed or were stopped, and how long the
-- finished ones took in whole seconds. Stored SQL jobs are told apart by their id.
WITH runs AS (
    SELECT DISTINCT
        run_id,
        job_path,
        job_id,
        cast(started_at AS DATE) AS started_on,
        (finished_at - started_at) DIV INTERVAL 1 SECOND AS seconds,
        error_text IS NOT NULL AS has_error
    FROM job_runs
)
SELECT
    job_path,
    job_id,
    started_on,
    count(*) AS runs,
    count_if(seconds IS NOT NULL AND has_error) AS failed_runs,
    count_if(seconds IS NULL) AS stopped_runs,
    coalesce(sum(seconds), 0) AS total_seconds,
    max(seconds) AS longest_seconds
FROM runs
GROUP BY job_path, job_id, started_on
