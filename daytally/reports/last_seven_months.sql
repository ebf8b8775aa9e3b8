-- Paid orders, their buyers and their fee in this month and each of the six before.
WITH months AS (
    SELECT cast(id AS INT) AS offset_months FROM range(-6, 1, 1, 1)
),
monthly AS (
    SELECT
        trunc(created_at, 'MONTH') AS first_day,
        count(*) AS order_count,
        count(DISTINCT buyer_id) AS buyers,
        sum(fee) AS fee
    FROM shop_orders
    WHERE is_paid(status) AND created_at >= month_offset(-6) AND created_at < month_offset(1)
    GROUP BY ALL
)
SELECT
    offset_months,
    month_text,
    coalesce(order_count, 0) AS order_count,
    coalesce(buyers, 0) AS buyers,
    coalesce(fee, 0) AS fee
FROM (SELECT offset_months, month_offset(offset_months) AS month_text FROM months)
LEFT JOIN monthly ON first_day = cast(month_text AS DATE)
