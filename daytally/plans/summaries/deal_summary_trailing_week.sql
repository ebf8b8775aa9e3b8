WITH calendar AS (
    SELECT unnest(range(min(created_on), max(created_on) + 1, INTERVAL 1 DAY))::DATE AS sum_for
    FROM good_items
)
SELECT
    sum_for,
    coalesce(sum(fee), 0)::BIGINT AS deal,
    count(DISTINCT order_id) AS deal_order,
    count(DISTINCT buyer_id) AS buyers
FROM calendar
LEFT JOIN (FROM good_items WHERE paid) ON created_on BETWEEN sum_for - 6 AND sum_for
GROUP BY sum_for
