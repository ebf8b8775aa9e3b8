WITH results AS (
    SELECT status, '{' || concat_ws(',', '"id":' || id, '"fee":' || fee) || '}' AS result
    FROM shop_orders
)
SELECT '1' AS job_id, '2015-03-30' AS datetime, result FROM results
UNION ALL
SELECT '1', '2015-03-31', result FROM results WHERE status NOT IN (0, -6, -7)
