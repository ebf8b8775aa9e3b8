WITH members AS (
    SELECT 'shop_id' AS breakdown, shop_id::VARCHAR AS member, status, buyer_id FROM shop_orders
    UNION ALL SELECT 'pay_type', pay_type::VARCHAR, status, buyer_id FROM shop_orders
    UNION ALL SELECT 'device', device, status, buyer_id FROM shop_orders
)
SELECT
    breakdown,
    member,
    count(*) FILTER (status = 0) AS awaiting,
    count(*) FILTER (status = -6) AS cancelled,
    count(*) FILTER (status = -7) AS timed_out,
    count(*) FILTER (status IS NULL) AS no_status,
    count(*) FILTER (status NOT IN (0, -6, -7)) AS paid,
    count(DISTINCT buyer_id) AS buyers
FROM members
GROUP BY breakdown, member
