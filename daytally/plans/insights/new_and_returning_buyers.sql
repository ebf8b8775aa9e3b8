WITH purchases AS (
    SELECT *, created_at::DATE = min(created_at::DATE) OVER (PARTITION BY buyer_id) AS is_new
    FROM shop_orders
    WHERE status NOT IN (0, -6, -7) AND buyer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    created_at::DATE AS sum_for,
    count(DISTINCT buyer_id) FILTER (is_new) AS new_buyers,
    count(DISTINCT buyer_id) FILTER (NOT is_new) AS returning_buyers,
    coalesce(sum(fee) FILTER (is_new), 0)::BIGINT AS new_fee,
    coalesce(sum(fee) FILTER (NOT is_new), 0)::BIGINT AS returning_fee,
    sum(new_buyers) OVER (ORDER BY sum_for)::BIGINT AS total_buyers
FROM purchases
GROUP BY sum_for
