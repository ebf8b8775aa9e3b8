SELECT
    shop_id,
    row_number() OVER (PARTITION BY shop_id ORDER BY coalesce(sum(fee), 0) DESC, product_id)::INT
        AS position,
    product_id,
    coalesce(sum(fee), 0)::BIGINT AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM order_items
WHERE status NOT IN (0, -6, -7) AND shop_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY shop_id, product_id
QUALIFY position <= 3
