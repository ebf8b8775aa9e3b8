WITH runs AS (
    SELECT *, if(count(*) OVER run = 3, min(created_on) OVER run, NULL) AS begun
    FROM good_items
    WINDOW run AS (ORDER BY line_no RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
arrivals AS (
    SELECT *, created_on < max(begun) OVER (ORDER BY line_no) AS late FROM runs
)
SELECT
    created_on,
    count(*) AS line_count,
    count(*) FILTER (late) AS late_lines,
    sum(if(late, fee, 0))::BIGINT AS late_gmv,
    sum(if(late AND paid, fee, 0))::BIGINT AS late_deal
FROM arrivals
GROUP BY created_on
