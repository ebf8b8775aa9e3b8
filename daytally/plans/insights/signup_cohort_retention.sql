WITH members AS (
    SELECT
        id AS buyer_id,
        created_at AS joined_at,
        strftime(created_at, '%Y%m')::INT AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM shop_users
)
SELECT
    cohort,
    date_diff('month', joined_at, created_at)::INT AS months_after,
    cohort_size,
    count(DISTINCT buyer_id) AS buyers,
    buyers / cohort_size AS retention,
    coalesce(sum(fee), 0)::BIGINT AS revenue
FROM shop_orders
JOIN members USING (buyer_id)
WHERE status NOT IN (0, -6, -7) AND months_after >= 0
GROUP BY cohort, months_after, cohort_size
