WITH compared AS (
    SELECT
        created_on,
        fee,
        [1, 2, 8, 16, 18, 22] AS needed,
        list_select(string_split(line, ','), needed) <> list_select(fields, needed) AS misread
    FROM good_items
)
SELECT
    created_on,
    count(*) AS line_count,
    count(*) FILTER (misread) AS misread_lines,
    coalesce(sum(fee) FILTER (misread), 0)::BIGINT AS misread_fee
FROM compared
GROUP BY created_on
