WITH totals AS (
    SELECT 'order_pays' AS source, count(*) AS row_count, [UNPACK(count(COLUMNS(*)))] AS filled,
        [UNPACK(sum(length(COLUMNS(*)::VARCHAR)))] AS lengths
    FROM order_pays
    UNION ALL
    SELECT 'order_items' AS source, count(*) AS row_count, [UNPACK(count(COLUMNS(*)))] AS filled,
        [UNPACK(sum(length(COLUMNS(*)::VARCHAR)))] AS lengths
    FROM order_items
    UNION ALL
    SELECT 'register_refs' AS source, count(*) AS row_count, [UNPACK(count(COLUMNS(*)))] AS filled,
        [UNPACK(sum(length(COLUMNS(*)::VARCHAR)))] AS lengths
    FROM register_refs
    UNION ALL
    SELECT 'shop_users' AS source, count(*) AS row_count, [UNPACK(count(COLUMNS(*)))] AS filled,
        [UNPACK(sum(length(COLUMNS(*)::VARCHAR)))] AS lengths
    FROM shop_users
    UNION ALL
    SELECT 'user_profiles' AS source, count(*) AS row_count, [UNPACK(count(COLUMNS(*)))] AS filled,
        [UNPACK(sum(length(COLUMNS(*)::VARCHAR)))] AS lengths
    FROM user_profiles
)
SELECT
    source,
    column_name,
    row_count,
    row_count - filled[ordinal_position] AS null_count,
    if(data_type = 'VARCHAR', coalesce(lengths[ordinal_position], 0)::BIGINT, NULL) AS text_length
FROM totals
JOIN information_schema.columns ON table_name = source
