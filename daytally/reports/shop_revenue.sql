-- The paid business of the shops whose paid items cost 5,000 cents or more on average.
SELECT
    shop_id,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT buyer_id) AS buyers,
    coalesce(sum(quantity), 0) AS quantity,
    sum(fee) AS revenue,
    try_divide(sum(fee), count(fee)) AS mean_fee
FROM order_items
WHERE is_paid(status) AND shop_id IS NOT NULL
GROUP BY shop_id
HAVING sum(fee) >= 5000 * count(fee)
