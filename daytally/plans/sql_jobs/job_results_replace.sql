WITH winners AS (
    SELECT run_id, error_text
    FROM job_runs
    WHERE job_id IS NOT NULL AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_id, started_at::DATE ORDER BY started_at DESC, run_id DESC
    ) = 1
)
SELECT DISTINCT run_id, rowid, job_id, datetime, result
FROM job_results
JOIN winners USING (run_id)
WHERE error_text IS NULL OR rowid = '1'
