SELECT
    line_no, id, order_id, buyer_id, shop_id, fields[6] AS product_name, fee, quantity, status,
    fields[19] AS buyer_note, created_on
FROM good_items
