-- For each column that points at an order or a user: how many rows point nowhere. Tables are
-- copied one by one, not at a single instant, and a join silently drops such rows.
--
-- Rows are counted per id before they are looked up, so a much-used id joins as one row.
WITH pointers AS (
    SELECT
        'order_items' AS source,
        stack(2, 'order_id', 'shop_orders', order_id, 'buyer_id', 'shop_users', buyer_id)
            AS (column_name, target, id)
    FROM order_items
    UNION ALL
    SELECT
        'register_refs',
        stack(2, 'inviter_id', 'shop_users', inviter_id, 'invitee_id', 'shop_users', invitee_id)
    FROM register_refs
    UNION ALL
    SELECT 'shop_orders', 'buyer_id', 'shop_users', buyer_id FROM shop_orders
    UNION ALL
    SELECT 'order_pays', 'order_id', 'shop_orders', order_id FROM order_pays
    UNION ALL
    SELECT 'user_profiles', 'user_id', 'shop_users', user_id FROM user_profiles
),
used AS (
    SELECT source, column_name, target, id, count(*) AS uses FROM pointers GROUP BY ALL
),
known AS (
    SELECT 'shop_orders' AS target, id, true AS found FROM shop_orders
    UNION ALL
    SELECT 'shop_users', id, true FROM shop_users
)
SELECT
    source,
    column_name,
    target,
    sum(uses) AS row_count,
    sum(if(id IS NULL, uses, 0)) AS null_rows,
    sum(if(id IS NOT NULL AND found IS NULL, uses, 0)) AS dangling_rows,
    count_if(id IS NOT NULL AND found IS NULL) AS unknown_ids
FROM used
LEFT JOIN known USING (target, id)
GROUP BY ALL
