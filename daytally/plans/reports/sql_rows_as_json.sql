SELECT
    id,
    '{' || concat_ws(
        ',',
        '"product_name":' || to_json(product_name),
        '"buyer_note":' || to_json(buyer_note),
        '"price":{' || concat_ws(',', '"fee":' || fee, '"quantity":' || quantity) || '}'
    ) || '}' AS result
FROM order_items
