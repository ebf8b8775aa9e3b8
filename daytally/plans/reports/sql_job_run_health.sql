SELECT
    job_path,
    job_id,
    started_at::DATE AS started_on,
    count(*) AS runs,
    count(error_text) FILTER (finished_at IS NOT NULL) AS failed_runs,
    count(*) - count(finished_at) AS stopped_runs,
    coalesce(sum(date_sub('second', started_at, finished_at)), 0)::BIGINT AS total_seconds,
    max(date_sub('second', started_at, finished_at)) AS longest_seconds
FROM (SELECT DISTINCT * FROM job_runs)
GROUP BY ALL
