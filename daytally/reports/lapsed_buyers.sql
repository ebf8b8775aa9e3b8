-- Active users who paid for an order before the date :since, and have ordered nothing since.
WITH lapsed AS (
    SELECT buyer_id
    FROM (SELECT buyer_id, created_at, is_paid(status) AS paid FROM shop_orders)
    WHERE created_at IS NOT NULL
    GROUP BY buyer_id
    HAVING bool_or(paid) AND max(created_at) < :since
)
SELECT id AS user_id, nickname, email
FROM shop_users
WHERE status = 1 AND EXISTS (SELECT 1 FROM lapsed WHERE buyer_id = id)
