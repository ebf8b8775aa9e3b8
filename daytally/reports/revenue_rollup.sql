-- Paid revenue by month, category and deal type, with subtotals up to a grand total. depth is the
-- number of columns grouped by. Items are summed per order before the rollup copies them.
WITH orders AS (
    SELECT
        year(created_at) * 100 + month(created_at) AS year_month,
        category,
        deal_type,
        order_id,
        sum(fee) AS fee,
        sum(quantity) AS quantity
    FROM order_items
    WHERE is_paid(status) AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    3 - bit_count(grouping_id()) AS depth,
    year_month,
    category,
    deal_type,
    coalesce(sum(fee), 0) AS revenue,
    coalesce(sum(quantity), 0) AS quantity,
    count(DISTINCT order_id) AS order_count
FROM orders
GROUP BY ROLLUP (year_month, category, deal_type)
