SELECT
    coalesce(orders.id, items.order_id) AS order_id,
    orders.fee AS order_fee,
    count(items.id) AS item_rows,
    coalesce(sum(items.fee), 0)::BIGINT AS item_fee,
    CASE
        WHEN orders.id IS NULL THEN 'no_order'
        WHEN item_rows = 0 THEN 'no_items'
        WHEN order_fee IS DISTINCT FROM item_fee THEN 'mismatch'
    END AS finding
FROM shop_orders AS orders
FULL JOIN (FROM order_items WHERE order_id IS NOT NULL) AS items ON items.order_id = orders.id
GROUP BY orders.id, items.order_id, orders.fee
HAVING finding IS NOT NULL
