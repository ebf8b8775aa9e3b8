-- The order totals per shop and month in the table :name.
SELECT shop_id, year_month, order_count, fee FROM IDENTIFIER(:name)
