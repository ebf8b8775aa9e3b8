-- How many rows each of the six database tables gained in each month, and the money in them.
WITH activity AS (
    SELECT 'order_items' AS source, created_at, fee AS amount FROM order_items
    UNION ALL
    SELECT 'shop_orders', created_at, fee FROM shop_orders
    UNION ALL
    SELECT 'order_pays', paid_at, amount FROM (SELECT DISTINCT id, paid_at, amount FROM order_pays)
    UNION ALL
    SELECT 'register_refs', created_at, reward FROM register_refs
    UNION ALL
    SELECT 'shop_users', created_at, NULL FROM shop_users
    UNION ALL
    SELECT 'user_profiles', created_at, NULL FROM user_profiles
)
SELECT
    source,
    year(created_at) * 100 + month(created_at) AS year_month,
    count(*) AS row_count,
    sum(amount) AS amount
FROM activity
GROUP BY ALL
