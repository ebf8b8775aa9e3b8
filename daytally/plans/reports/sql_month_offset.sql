WITH months AS (
    SELECT
        n::INT AS offset_months,
        strftime(DATE '2015-03-01' + to_months(n), '%Y-%m') AS month_text
    FROM range(-6, 1) AS offsets (n)
)
SELECT
    offset_months,
    month_text,
    count(id) AS order_count,
    count(DISTINCT buyer_id) AS buyers,
    coalesce(sum(fee), 0)::BIGINT AS fee
FROM months
LEFT JOIN shop_orders ON strftime(created_at, '%Y-%m') = month_text AND status NOT IN (0, -6, -7)
GROUP BY offset_months, month_text
