-- Orders on which the order table and the item table disagree. The deal summary adds up items
-- and most reports add up orders, so these rows explain a gap between the two.
WITH itemised AS (
    SELECT order_id, count(*) AS item_rows, coalesce(sum(fee), 0) AS item_fee
    FROM order_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    coalesce(id, order_id) AS order_id,
    fee AS order_fee,
    coalesce(item_rows, 0) AS item_rows,
    coalesce(item_fee, 0) AS item_fee,
    CASE
        WHEN id IS NULL THEN 'no_order'
        WHEN itemised.order_id IS NULL THEN 'no_items'
        ELSE 'mismatch'
    END AS finding
FROM shop_orders
FULL JOIN itemised ON order_id = id
WHERE (fee = item_fee) IS NOT TRUE
