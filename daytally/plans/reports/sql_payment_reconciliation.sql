SELECT
    coalesce(owed.id, order_id) AS order_id,
    fee,
    count(notices.id) AS payments,
    coalesce(sum(amount), 0)::BIGINT AS amount,
    CASE
        WHEN owed.id IS NULL THEN 'no_paid_order'
        WHEN count(notices.id) = 0 THEN 'no_payment'
        WHEN fee = coalesce(sum(amount), 0) THEN 'matched'
        ELSE 'mismatch'
    END AS outcome
FROM (FROM shop_orders WHERE status NOT IN (0, -6, -7)) AS owed
FULL JOIN (SELECT DISTINCT * FROM order_pays WHERE order_id IS NOT NULL) AS notices
    ON notices.order_id = owed.id
GROUP BY owed.id, notices.order_id, fee
