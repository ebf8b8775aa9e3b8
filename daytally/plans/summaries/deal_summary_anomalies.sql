WITH calendar AS (
    SELECT unnest(
        range(least(min(created_on), DATE '2015-03-31'), DATE '2015-04-01', INTERVAL 1 DAY)
    )::DATE AS sum_for
    FROM good_items
),
days AS (
    SELECT sum_for, count(id) AS line_count, count(DISTINCT id) AS item_count
    FROM calendar
    LEFT JOIN good_items ON created_on = sum_for
    GROUP BY sum_for
),
compared AS (
    SELECT today.*, if(count(earlier.sum_for) = 4, median(earlier.line_count), NULL) AS expected
    FROM days AS today
    LEFT JOIN days AS earlier ON today.sum_for - earlier.sum_for IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT
    sum_for,
    line_count,
    item_count,
    expected AS expected_lines,
    CASE
        WHEN sum_for > ALL (SELECT sum_for FROM days WHERE line_count > 0) THEN 'missing'
        WHEN line_count > 0 AND line_count >= 1.5 * item_count THEN 'doubled'
        WHEN expected IS NULL THEN NULL
        WHEN (line_count - expected) ** 2 <= 9 * greatest(expected, 1) THEN 'usual'
        WHEN line_count >= 1.5 * expected THEN 'spike'
        WHEN 1.5 * line_count <= expected THEN 'drop'
        ELSE 'usual'
    END AS verdict
FROM compared
