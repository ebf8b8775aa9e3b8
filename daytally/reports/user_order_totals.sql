-- Lifetime order totals of every user, including those who never ordered.
WITH buyers AS (
    SELECT
        buyer_id,
        count(*) AS order_count,
        count_if(is_paid(status)) AS paid_orders,
        sum(fee) FILTER (WHERE is_paid(status)) AS paid_fee,
        max(created_at) AS last_order_at
    FROM shop_orders
    GROUP BY buyer_id
)
SELECT
    id AS user_id,
    coalesce(order_count, 0) AS order_count,
    coalesce(paid_orders, 0) AS paid_orders,
    coalesce(paid_fee, 0) AS paid_fee,
    cast(last_order_at AS DATE) AS last_order_on
FROM shop_users
LEFT JOIN buyers ON buyer_id = id
