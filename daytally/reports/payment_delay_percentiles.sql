-- Exact percentiles of the seconds that buyers take to pay, per gateway.
--
-- There are few gateways, so their payments are never ranked one by one. They are counted per
-- second of delay, and ranked within bands of 4,096 seconds and across the bands. Payments reach
-- their order in lanes, because a single order id may attract any number of notices.
WITH payments AS (
    SELECT order_id, gateway, paid_at, pmod(hash(id), 1024) AS lane
    FROM order_pays
    WHERE amount > 0 AND order_id IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY id, order_id, gateway, paid_at
),
order_times AS (
    SELECT order_id, lane, created_at
    FROM (SELECT DISTINCT order_id, lane FROM payments)
    JOIN shop_orders ON id = order_id
),
delays AS (
    SELECT gateway, delay, shiftright(delay, 12) AS band, count(*) AS payments
    FROM (
        SELECT gateway, (paid_at - created_at) DIV INTERVAL 1 SECOND AS delay
        FROM payments
        JOIN order_times USING (order_id, lane)
        WHERE paid_at >= created_at
    )
    GROUP BY gateway, delay
),
bands AS (
    SELECT
        gateway,
        band,
        sum(sum(payments)) OVER (PARTITION BY gateway ORDER BY band) - sum(payments) AS quicker,
        sum(sum(payments)) OVER (PARTITION BY gateway) AS total
    FROM delays
    GROUP BY gateway, band
),
ranked AS (
    SELECT
        delays.gateway,
        delay,
        total,
        quicker + sum(payments) OVER (PARTITION BY delays.gateway, delays.band ORDER BY delay)
            AS reached
    FROM delays
    JOIN bands ON bands.gateway <=> delays.gateway AND bands.band = delays.band
)
SELECT
    gateway,
    max(total) AS payments,
    min(delay) FILTER (WHERE 100 * reached >= 50 * total) AS p50,
    min(delay) FILTER (WHERE 100 * reached >= 90 * total) AS p90,
    min(delay) FILTER (WHERE 100 * reached >= 99 * total) AS p99
FROM ranked
GROUP BY gateway
