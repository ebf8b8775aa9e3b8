WITH asked AS (
    SELECT
        CASE
            WHEN sum_for IS NULL THEN started_at::DATE - 1
            WHEN regexp_full_match(sum_for, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sum_for >= '0001'
            THEN try_cast(sum_for AS DATE)
        END AS created_on,
        count(DISTINCT run_id) AS requests
    FROM job_runs
    WHERE job_path = '/job/dealsummary'
    GROUP BY ALL
)
SELECT
    strftime(created_on, '%Y%m')::INT AS year_month,
    day(created_on)::INT AS day,
    requests,
    coalesce(sum(fee), 0)::BIGINT AS gmv,
    count(DISTINCT order_id) AS gross_order,
    coalesce(sum(quantity), 0)::BIGINT AS gross_item,
    coalesce(sum(fee) FILTER (paid), 0)::BIGINT AS deal,
    (sum(fee) FILTER (paid) // count(DISTINCT order_id) FILTER (paid))::BIGINT AS per_order,
    count(DISTINCT order_id) FILTER (paid) AS deal_order,
    coalesce(sum(quantity) FILTER (paid), 0)::BIGINT AS deal_item
FROM asked
LEFT JOIN good_items USING (created_on)
WHERE created_on IS NOT NULL
GROUP BY created_on, requests
