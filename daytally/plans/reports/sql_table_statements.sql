SELECT
    shop_id,
    strftime(created_at, '%Y%m')::INT AS year_month,
    count(*) AS order_count,
    coalesce(sum(fee), 0)::BIGINT AS fee
FROM shop_orders
WHERE created_at < DATE '2015-04-01'
GROUP BY shop_id, year_month
