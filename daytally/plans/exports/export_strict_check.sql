WITH records AS (
    FROM item_records
    UNION ALL BY NAME FROM invitation_records
    UNION ALL BY NAME FROM user_records
    UNION ALL BY NAME FROM profile_records
),
judged AS (
    SELECT
        source,
        line_no,
        reason IS NOT NULL
            AND (source = 'register_ref_lines' AND created_on <> DATE '2015-03-10') IS NOT TRUE
            AS fatal
    FROM records
),
exports (source) AS (
    VALUES ('order_item_lines'), ('register_ref_lines'), ('user_lines'), ('user_profile_lines')
)
SELECT
    source,
    count(line_no) AS line_count,
    count(*) FILTER (fatal) AS fatal_lines,
    min(line_no) FILTER (fatal) AS first_fatal,
    fatal_lines = 0 AS passed
FROM exports
LEFT JOIN judged USING (source)
GROUP BY source
