WITH gateways AS (
    SELECT
        gateway,
        count(*) AS payments,
        list_sort(list((epoch_us(paid_at) - epoch_us(created_at)) // 1000000)) AS delays
    FROM (SELECT DISTINCT * FROM order_pays)
    JOIN shop_orders ON shop_orders.id = order_id
    WHERE amount > 0 AND paid_at >= created_at
    GROUP BY gateway
)
SELECT
    gateway,
    payments,
    delays[(50 * payments + 99) // 100] AS p50,
    delays[(90 * payments + 99) // 100] AS p90,
    delays[(99 * payments + 99) // 100] AS p99
FROM gateways
