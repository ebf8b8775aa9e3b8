-- How orders end, side by side per shop, per payment type and per device.
SELECT
    CASE
        WHEN grouping(shop_id) = 0 THEN 'shop_id'
        WHEN grouping(pay_type) = 0 THEN 'pay_type'
        ELSE 'device'
    END AS breakdown,
    coalesce(cast(shop_id AS STRING), cast(pay_type AS STRING), device) AS member,
    count_if(status = 0) AS awaiting,
    count_if(status = -6) AS cancelled,
    count_if(status = -7) AS timed_out,
    count_if(status IS NULL) AS no_status,
    count_if(was_paid) AS paid,
    count(DISTINCT buyer_id) AS buyers
FROM (SELECT *, is_paid(status) AS was_paid FROM shop_orders)
GROUP BY GROUPING SETS (shop_id, pay_type, device)
