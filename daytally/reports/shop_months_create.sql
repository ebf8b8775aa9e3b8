-- Create the table :name, with order totals per shop and month from the orders created before the
-- date :before.
CREATE TABLE IDENTIFIER(:name)
USING parquet
PARTITIONED BY (year_month)
AS SELECT /*+ REBALANCE(year_month) */
    shop_id,
    count(*) AS order_count,
    coalesce(sum(fee), 0) AS fee,
    year(created_at) * 100 + month(created_at) AS year_month
FROM shop_orders
WHERE created_at < :before
GROUP BY ALL
