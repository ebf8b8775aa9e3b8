SELECT id, line_no, order_id, fee, quantity, status, created_on
FROM good_items
QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
