SELECT
    id,
    shop_id,
    sum(coalesce(fee, 0)) OVER (PARTITION BY shop_id ORDER BY created_at, id)::BIGINT
        AS running_fee,
    sum(coalesce(fee, 0)) OVER (
        PARTITION BY shop_id ORDER BY created_at RANGE INTERVAL 24 HOURS PRECEDING
    )::BIGINT AS trailing_fee
FROM order_items
WHERE status NOT IN (0, -6, -7) AND shop_id IS NOT NULL AND created_at IS NOT NULL
