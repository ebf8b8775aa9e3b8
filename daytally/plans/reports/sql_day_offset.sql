SELECT
    n::INT AS offset_days,
    (DATE '2015-03-11' + n::INT)::VARCHAR AS day_text,
    count(id) AS order_count,
    coalesce(sum(fee), 0)::BIGINT AS fee
FROM range(-30, 0) AS days (n)
LEFT JOIN shop_orders ON created_at::DATE = DATE '2015-03-11' + n::INT
GROUP BY n
