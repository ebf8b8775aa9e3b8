SELECT
    invited.id AS ref_id,
    ref_type,
    count(bought.id) AS order_count,
    coalesce(sum(fee), 0)::BIGINT AS revenue
FROM register_refs AS invited
LEFT JOIN (FROM shop_orders WHERE status NOT IN (0, -6, -7)) AS bought
    ON buyer_id = invitee_id
    AND bought.created_at >= invited.created_at
    AND bought.created_at < invited.created_at + INTERVAL 168 HOURS
WHERE invited.status IN (1, 2) AND invitee_id IS NOT NULL AND invited.created_at IS NOT NULL
GROUP BY invited.id, ref_type
