-- Orders and their fee by how many weeks and calendar months before today they were created, with
-- the first day of that week and the name of that month.
WITH ages AS (
    SELECT
        cast(ceil(datediff(date(0), date(created_at)) / 7) AS INT) AS weeks_back,
        (year(date(0)) - year(created_at)) * 12 + month(date(0)) - month(created_at) AS months_back,
        min(created_at) AS first_at,
        count(*) AS order_count,
        coalesce(sum(fee), 0) AS fee
    FROM shop_orders
    GROUP BY weeks_back, months_back
)
SELECT
    weeks_back,
    months_back,
    date(-7 * weeks_back) AS week_text,
    month(-months_back) AS month_text,
    date(first_at) AS first_on,
    month(first_at) AS month_no,
    order_count,
    fee
FROM ages
