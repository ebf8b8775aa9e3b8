WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE status NOT IN (0, -6, -7)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
FROM baskets AS a
JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b
HAVING count(*) >= 2
