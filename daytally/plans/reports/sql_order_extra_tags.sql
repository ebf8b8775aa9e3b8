WITH elements AS (
    SELECT id, fee, doc -> '$.source' AS source, unnest(doc -> '$.tags[*]') AS tag
    FROM (SELECT id, fee, try_cast(extra_json AS JSON) AS doc FROM shop_orders)
),
tagged AS (
    SELECT DISTINCT
        id,
        fee,
        CASE WHEN json_type(source) = 'VARCHAR' THEN source ->> '$' END AS source,
        tag ->> '$' AS tag
    FROM elements
    WHERE json_type(tag) = 'VARCHAR'
)
SELECT source, tag, count(*) AS order_count, coalesce(sum(fee), 0)::BIGINT AS fee
FROM tagged
GROUP BY source, tag
