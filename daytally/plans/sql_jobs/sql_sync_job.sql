WITH listed AS (
    SELECT
        id,
        created_at,
        '{' || concat_ws(
            ',',
            '"id":' || id,
            '"fee":' || fee,
            '"created_at":"' || strftime(created_at, '%Y-%m-%d %H:%M:%S') || '"',
            '"buyer_id":' || buyer_id
        ) || '}' AS result
    FROM shop_orders
)
SELECT row_number() OVER (ORDER BY result DESC)::INT AS position, result
FROM listed
QUALIFY position <= 200
