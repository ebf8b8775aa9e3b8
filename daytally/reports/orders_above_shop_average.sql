-- Orders whose fee is above the mean of their shop, compared exactly.
--
-- There are too many shops to broadcast, and one may hold much of the table. Each shop's totals
-- are therefore made available in every lane in which it has orders, and joined lane by lane.
WITH priced AS (
    SELECT id, shop_id, fee, pmod(hash(id), 1024) AS lane
    FROM shop_orders
    WHERE shop_id IS NOT NULL AND fee IS NOT NULL
),
totals AS (
    SELECT
        shop_id,
        lane,
        sum(count(*)) OVER (PARTITION BY shop_id) AS shop_orders,
        sum(sum(fee)) OVER (PARTITION BY shop_id) AS shop_fee
    FROM priced
    GROUP BY shop_id, lane
)
SELECT id, shop_id, fee, shop_fee / shop_orders AS shop_mean
FROM priced
JOIN totals USING (shop_id, lane)
WHERE cast(fee AS DECIMAL(19)) * shop_orders > shop_fee
