-- Replace the month :year_month in the table :name by that whole month's totals. Other months
-- are neither read nor written.
INSERT OVERWRITE IDENTIFIER(:name) PARTITION (year_month = :year_month)
SELECT shop_id, count(*) AS order_count, coalesce(sum(fee), 0) AS fee
FROM shop_orders
WHERE created_at >= make_date(:year_month DIV 100, :year_month % 100, 1)
    AND created_at < make_date(:year_month DIV 100, :year_month % 100, 1) + INTERVAL 1 MONTH
GROUP BY shop_id
