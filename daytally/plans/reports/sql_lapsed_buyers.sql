SELECT id AS user_id, nickname, email
FROM shop_users AS account
WHERE status = 1
    AND EXISTS (
        FROM shop_orders
        WHERE buyer_id = account.id AND created_at < DATE '2015-03-01' AND status NOT IN (0, -6, -7)
    )
    AND NOT EXISTS (
        FROM shop_orders WHERE buyer_id = account.id AND created_at >= DATE '2015-03-01'
    )
