-- Orders and their fee per traffic source and tag, both taken from the order's extra JSON.
-- Only JSON strings count as either, and an order counts once under each of its tags.
--
-- Parsing costs far more than grouping and many orders have the same text, so orders are summed
-- per text first.
WITH texts AS (
    SELECT extra_json, count(*) AS orders, sum(fee) AS fee
    FROM shop_orders
    WHERE contains(extra_json, '[')
    GROUP BY extra_json
),
tagged AS (
    SELECT orders, fee, extra.source, explode(array_distinct(extra.tags)) AS tag
    FROM (SELECT orders, fee, order_extra(extra_json) AS extra FROM texts)
)
SELECT source, tag, sum(orders) AS order_count, coalesce(sum(fee), 0) AS fee
FROM tagged
GROUP BY source, tag
