SELECT
    shop_users.id AS user_id,
    count(shop_orders.id) AS order_count,
    count(*) FILTER (shop_orders.status NOT IN (0, -6, -7)) AS paid_orders,
    coalesce(sum(fee) FILTER (shop_orders.status NOT IN (0, -6, -7)), 0)::BIGINT AS paid_fee,
    max(shop_orders.created_at)::DATE AS last_order_on
FROM shop_users
LEFT JOIN shop_orders ON buyer_id = shop_users.id
GROUP BY shop_users.id
