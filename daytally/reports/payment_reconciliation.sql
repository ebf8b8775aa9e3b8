-- Paid orders against the payments received, with what is left over on either side.
WITH received AS (
    SELECT order_id, count(*) AS payments, coalesce(sum(amount), 0) AS amount
    FROM (SELECT DISTINCT id, order_id, amount FROM order_pays WHERE order_id IS NOT NULL)
    GROUP BY order_id
),
owed AS (
    SELECT id, fee FROM shop_orders WHERE is_paid(status)
)
SELECT
    coalesce(owed.id, received.order_id) AS order_id,
    fee,
    coalesce(received.payments, 0) AS payments,
    coalesce(received.amount, 0) AS amount,
    CASE
        WHEN owed.id IS NULL THEN 'no_paid_order'
        WHEN received.order_id IS NULL THEN 'no_payment'
        WHEN fee = received.amount THEN 'matched'
        ELSE 'mismatch'
    END AS outcome
FROM owed
FULL JOIN received ON received.order_id = owed.id
