SELECT
    strftime(created_at, '%Y%m')::INT AS year_month,
    ref_type,
    count(*) AS sent,
    count(*) FILTER (status IN (1, 2)) AS accepted,
    count(*) FILTER (status = 2) AS activated,
    count(*) FILTER (status = 2 AND EXISTS (
        FROM shop_orders
        WHERE buyer_id = invitee_id
            AND shop_orders.status NOT IN (0, -6, -7)
            AND shop_orders.created_at >= register_refs.created_at
    )) AS bought
FROM register_refs
WHERE created_at IS NOT NULL
GROUP BY year_month, ref_type
