WITH resent AS (
    SELECT min(line_no) AS first_line, max(line_no) AS last_line
    FROM good_items
    GROUP BY id
    HAVING count(*) > 1
)
SELECT
    original.status AS first_status,
    newest.status AS last_status,
    count(*) AS item_count,
    sum(newest.fee - original.fee)::BIGINT AS gmv_change,
    sum(newest.fee * newest.paid::INT - original.fee * original.paid::INT)::BIGINT AS deal_change
FROM resent
JOIN good_items AS original ON original.line_no = first_line
JOIN good_items AS newest ON newest.line_no = last_line
GROUP BY ALL
