WITH orders AS (
    SELECT
        *,
        coalesce(status NOT IN (0, -6, -7), false) AS paid,
        coalesce(epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_time > 60e6, true) AS opens
    FROM shop_orders
    WHERE buyer_id IS NOT NULL AND shop_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY buyer_id, shop_id ORDER BY created_at, id)
),
bursts AS (
    SELECT *, count_if(opens) OVER (PARTITION BY buyer_id, shop_id ORDER BY created_at, id) AS burst
    FROM orders
)
SELECT
    id,
    first_value(id) OVER in_burst AS first_id,
    buyer_id,
    shop_id,
    fee,
    paid AND count_if(paid) OVER in_burst > 1 AS paid_again
FROM bursts
WINDOW in_burst AS (PARTITION BY buyer_id, shop_id, burst ORDER BY created_at, id)
QUALIFY id <> first_id
