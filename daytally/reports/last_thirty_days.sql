-- Orders and their fee on each of the 30 days before today.
WITH days AS (
    SELECT cast(id AS INT) AS offset_days FROM range(-30, 0, 1, 1)
),
daily AS (
    SELECT cast(created_at AS DATE) AS created_on, count(*) AS order_count, sum(fee) AS fee
    FROM shop_orders
    WHERE created_at >= day_offset(-30) AND created_at < day_offset(0)
    GROUP BY ALL
)
SELECT offset_days, day_text, coalesce(order_count, 0) AS order_count, coalesce(fee, 0) AS fee
FROM (SELECT offset_days, day_offset(offset_days) AS day_text FROM days)
LEFT JOIN daily ON created_on = cast(day_text AS DATE)
