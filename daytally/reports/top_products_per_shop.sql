-- Each shop's three best-selling products by paid revenue.
--
-- Spark applies the limit on the rank before the shuffle too, so a shop with very many products
-- sends only three from each task.
WITH products AS (
    SELECT
        shop_id,
        product_id,
        coalesce(sum(fee), 0) AS revenue,
        coalesce(sum(quantity), 0) AS quantity
    FROM order_items
    WHERE is_paid(status) AND shop_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY shop_id, product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY revenue DESC, product_id) AS position
    FROM products
)
SELECT shop_id, position, product_id, revenue, quantity FROM ranked WHERE position <= 3
