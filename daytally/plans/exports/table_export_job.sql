WITH source_rows AS (
    SELECT 'order_pays' AS source, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts,
        [UNPACK(typeof(COLUMNS(*)))] AS types
    FROM order_pays
    UNION ALL
    SELECT 'order_items' AS source, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts,
        [UNPACK(typeof(COLUMNS(*)))] AS types
    FROM order_items
    UNION ALL
    SELECT 'register_refs' AS source, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts,
        [UNPACK(typeof(COLUMNS(*)))] AS types
    FROM register_refs
    UNION ALL
    SELECT 'shop_users' AS source, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts,
        [UNPACK(typeof(COLUMNS(*)))] AS types
    FROM shop_users
    UNION ALL
    SELECT 'user_profiles' AS source, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts,
        [UNPACK(typeof(COLUMNS(*)))] AS types
    FROM user_profiles
)
SELECT
    source,
    array_to_string(
        list_transform(texts, lambda text, i: CASE
            WHEN text IS NULL THEN '\N'
            WHEN types[i] LIKE 'TIMESTAMP%' THEN split_part(text, '.', 1)
            ELSE regexp_replace(text, '[\\,\n]', '\\\0', 'g')
        END),
        ','
    ) AS record
FROM source_rows
