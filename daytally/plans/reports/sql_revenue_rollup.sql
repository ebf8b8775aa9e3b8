SELECT
    (3 - grouping(year_month) - grouping(category) - grouping(deal_type))::INT AS depth,
    year_month,
    category,
    deal_type,
    coalesce(sum(fee), 0)::BIGINT AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT order_id) AS order_count
FROM (SELECT *, strftime(created_at, '%Y%m')::INT AS year_month FROM order_items)
WHERE status NOT IN (0, -6, -7) AND created_at IS NOT NULL
GROUP BY ROLLUP (year_month, category, deal_type)
HAVING count(*) > 0
