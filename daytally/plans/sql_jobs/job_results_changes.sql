WITH winners AS (
    SELECT run_id, job_id, started_at::DATE::TEXT AS datetime, error_text
    FROM job_runs
    WHERE job_id IS NOT NULL AND finished_at IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY job_id, started_at::DATE ORDER BY started_at DESC, run_id DESC) = 1
),
shown AS (
    SELECT run_id, result, row_number() OVER (PARTITION BY run_id, result) AS nth
    FROM (SELECT DISTINCT * FROM job_results) AS logged
    WHERE logged.rowid <> '1'
),
dates AS (
    SELECT
        job_id,
        datetime,
        coalesce(listed, []) AS results,
        lag(datetime) OVER in_order AS previous_datetime,
        lag(coalesce(listed, [])) OVER in_order AS previous_results
    FROM winners
    LEFT JOIN (SELECT run_id, list((result, nth)) AS listed FROM shown GROUP BY ALL) USING (run_id)
    WHERE error_text IS NULL
    WINDOW in_order AS (PARTITION BY job_id ORDER BY datetime)
)
SELECT
    job_id,
    datetime,
    previous_datetime,
    len(list_intersect(results, previous_results)) AS kept_rows,
    len(results) - kept_rows AS added_rows,
    len(previous_results) - kept_rows AS removed_rows
FROM dates
WHERE previous_datetime IS NOT NULL
