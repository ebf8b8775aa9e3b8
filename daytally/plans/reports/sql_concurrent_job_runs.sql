WITH runs AS (SELECT DISTINCT run_id, started_at, finished_at FROM job_runs)
SELECT runs.run_id, count(*) FILTER (other.run_id <> runs.run_id) AS running
FROM runs
LEFT JOIN runs AS other
    ON other.started_at <= runs.started_at AND other.finished_at > runs.started_at
GROUP BY runs.run_id
