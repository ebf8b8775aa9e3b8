WITH profiles AS (FROM user_profiles QUALIFY id = max(id) OVER (PARTITION BY user_id))
SELECT
    province,
    strftime(shop_orders.created_at, '%Y%m')::INT AS year_month,
    count(*) AS order_count,
    count(DISTINCT buyer_id) AS buyers,
    coalesce(sum(fee), 0)::BIGINT AS revenue
FROM shop_orders
JOIN shop_users ON shop_users.id = buyer_id AND shop_users.status = 1
JOIN profiles ON user_id = buyer_id
WHERE shop_orders.status NOT IN (0, -6, -7) AND shop_orders.created_at IS NOT NULL
GROUP BY province, year_month
