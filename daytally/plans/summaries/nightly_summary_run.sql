WITH items AS (
    SELECT *, status NOT IN (0, -6, -7) AS paid
    FROM order_items
    WHERE created_at::DATE = DATE '2015-03-10' AND list_count([order_id, fee, quantity, status]) = 4
),
deals AS (
    SELECT
        'deal' AS summary,
        0 AS group_code,
        coalesce(sum(fee), 0)::BIGINT AS gmv,
        count(DISTINCT order_id) AS gross_order,
        coalesce(sum(quantity), 0)::BIGINT AS gross_item,
        coalesce(sum(fee) FILTER (paid), 0)::BIGINT AS deal,
        (sum(fee) FILTER (paid) // count(DISTINCT order_id) FILTER (paid))::BIGINT AS per_order,
        count(DISTINCT order_id) FILTER (paid) AS deal_order,
        coalesce(sum(quantity) FILTER (paid), 0)::BIGINT AS deal_item
    FROM items
),
invitations AS (
    SELECT
        'reference' AS summary,
        ref_type AS group_code,
        count(*) AS total,
        count(*) FILTER (status = 1) AS registered,
        count(*) FILTER (status = 2) AS activated
    FROM register_refs
    WHERE created_at::DATE = DATE '2015-03-10' AND status IS NOT NULL AND ref_type IS NOT NULL
    GROUP BY ref_type
),
users AS (
    SELECT
        'user' AS summary,
        (channel > 2)::INT AS group_code,
        count(*) FILTER (shop_users.created_at::DATE <= DATE '2015-03-10') AS total,
        count(*) FILTER (shop_users.created_at::DATE = DATE '2015-03-10') AS net_increase
    FROM shop_users
    JOIN user_profiles ON user_id = shop_users.id
    WHERE status = 1 AND shop_users.created_at IS NOT NULL AND channel BETWEEN 1 AND 4
    GROUP BY group_code
)
FROM deals UNPIVOT INCLUDE NULLS (
    amount FOR measure IN (gmv, gross_order, gross_item, deal, per_order, deal_order, deal_item)
)
UNION ALL FROM invitations UNPIVOT (amount FOR measure IN (total, registered, activated))
UNION ALL FROM users UNPIVOT (amount FOR measure IN (total, net_increase))
