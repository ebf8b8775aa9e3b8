WITH pointers (source, column_name, id) AS (
    SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'buyer_id', buyer_id FROM order_items
    UNION ALL SELECT 'register_refs', 'inviter_id', inviter_id FROM register_refs
    UNION ALL SELECT 'register_refs', 'invitee_id', invitee_id FROM register_refs
    UNION ALL SELECT 'shop_orders', 'buyer_id', buyer_id FROM shop_orders
    UNION ALL SELECT 'order_pays', 'order_id', order_id FROM order_pays
    UNION ALL SELECT 'user_profiles', 'user_id', user_id FROM user_profiles
),
checked AS (
    SELECT
        *,
        if(column_name = 'order_id', 'shop_orders', 'shop_users') AS target,
        CASE target
            WHEN 'shop_orders' THEN id NOT IN (SELECT id FROM shop_orders)
            ELSE id NOT IN (SELECT id FROM shop_users)
        END AS dangles
    FROM pointers
)
SELECT
    source,
    column_name,
    target,
    count(*) AS row_count,
    count(*) - count(id) AS null_rows,
    count(id) FILTER (dangles) AS dangling_rows,
    count(DISTINCT id) FILTER (dangles) AS unknown_ids
FROM checked
GROUP BY ALL
