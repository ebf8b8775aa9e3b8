-- Pairs of products that were paid for together in at least two orders.
--
-- An ordinary order simply lists its pairs. For huge orders that would be quadratic, so they go
-- through prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), which is exact. Each product sets
-- aside the largest huge order it is in. Of the orders that two products share, only the largest
-- can be set aside by either, so two that share at least two orders still meet; the huge orders
-- they share are then counted from their lists. Which orders count as huge changes no result.
WITH paid AS (
    SELECT order_id, product_id
    FROM order_items
    WHERE is_paid(status) AND order_id IS NOT NULL AND product_id IS NOT NULL
),
huge AS (
    SELECT order_id, count(*) AS size
    FROM paid
    GROUP BY order_id
    HAVING size > 256
    ORDER BY size DESC, order_id
    LIMIT 100000
),
ordinary AS (
    SELECT /*+ BROADCAST(huge) */ sort_array(collect_set(product_id)) AS products
    FROM paid ANTI JOIN huge USING (order_id)
    GROUP BY order_id
),
-- As an aggregate, the product is shuffled anew for the last joins, so Spark can split their skew.
in_huge AS (
    SELECT /*+ BROADCAST(huge) */
        max(product_id) AS product, sort_array(collect_set(struct(size, order_id))) AS orders
    FROM paid JOIN huge USING (order_id)
    GROUP BY product_id
),
prefixes AS (
    SELECT product, order_id, size DIV 256 AS blocks
    FROM (SELECT product, inline(slice(orders, 1, size(orders) - 1)) FROM in_huge)
),
meetings AS (
    SELECT product_a, explode(slice(products, place + 2, size(products))) AS product_b, 1 AS orders
    FROM (SELECT products, posexplode(products) AS (place, product_a) FROM ordinary)
    UNION ALL
    SELECT a.product, b.product, 0
    FROM (SELECT *, pmod(hash(product), blocks) AS block FROM prefixes) AS a
    JOIN (SELECT *, explode(sequence(0, blocks - 1)) AS block FROM prefixes) AS b
        ON a.order_id = b.order_id AND a.block = b.block AND a.product < b.product
),
counted AS (
    SELECT
        product_a,
        product_b,
        ordinary_orders + zeroifnull(array_size(array_intersect(a.orders, b.orders))) AS order_count
    FROM (SELECT product_a, product_b, sum(orders) AS ordinary_orders FROM meetings GROUP BY ALL)
    LEFT JOIN in_huge AS a ON a.product = product_a
    LEFT JOIN in_huge AS b ON b.product = product_b
)
SELECT * FROM counted WHERE order_count >= 2
