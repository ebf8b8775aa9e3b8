-- Monthly paid revenue from active users, by the province in their newest profile.
--
-- Orders are summed per buyer and month first. A busy buyer then joins as a few rows, and
-- counting those rows gives the distinct buyers.
WITH buyer_months AS (
    SELECT
        buyer_id AS user_id,
        year(created_at) * 100 + month(created_at) AS year_month,
        count(*) AS order_count,
        sum(fee) AS revenue
    FROM shop_orders
    WHERE is_paid(status) AND created_at IS NOT NULL
    GROUP BY ALL
),
provinces AS (
    SELECT user_id, max_by(province, id) AS province FROM user_profiles GROUP BY user_id
)
SELECT
    province,
    year_month,
    sum(order_count) AS order_count,
    count(*) AS buyers,
    coalesce(sum(revenue), 0) AS revenue
FROM buyer_months
JOIN provinces USING (user_id)
JOIN shop_users ON shop_users.id = user_id AND shop_users.status = 1
GROUP BY province, year_month
