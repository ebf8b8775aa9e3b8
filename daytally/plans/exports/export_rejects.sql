WITH records AS (
    FROM item_records
    UNION ALL BY NAME FROM invitation_records
    UNION ALL BY NAME FROM user_records
    UNION ALL BY NAME FROM profile_records
)
SELECT source, line_no, line AS value, reason FROM records WHERE reason IS NOT NULL
