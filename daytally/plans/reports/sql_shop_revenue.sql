SELECT
    shop_id,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT buyer_id) AS buyers,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    sum(fee)::BIGINT AS revenue,
    avg(fee) AS mean_fee
FROM order_items
WHERE status NOT IN (0, -6, -7) AND shop_id IS NOT NULL
GROUP BY shop_id
HAVING avg(fee) >= 5000
