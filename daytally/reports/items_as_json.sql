-- Every order item's texts and price as one JSON document, without null members.
SELECT
    id,
    to_json(
        struct(product_name, buyer_note, struct(fee, quantity) AS price),
        map('ignoreNullFields', 'true')
    ) AS result
FROM order_items
