WITH aged AS (
    SELECT
        *,
        ceil((DATE '2015-03-11' - created_at::DATE) / 7)::INT AS weeks_back,
        date_diff('month', created_at::DATE, DATE '2015-03-11')::INT AS months_back
    FROM shop_orders
)
SELECT
    weeks_back,
    months_back,
    (DATE '2015-03-11' - 7 * weeks_back)::TEXT AS week_text,
    strftime(min(created_at), '%Y-%m') AS month_text,
    min(created_at)::DATE AS first_on,
    month(min(created_at))::INT AS month_no,
    count(*) AS order_count,
    coalesce(sum(fee), 0)::BIGINT AS fee
FROM aged
GROUP BY weeks_back, months_back
