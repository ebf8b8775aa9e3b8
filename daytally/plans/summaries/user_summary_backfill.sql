WITH calendar AS (
    SELECT unnest(range(min(created_on), max(created_on) + 1, INTERVAL 1 DAY))::DATE AS sum_for
    FROM user_pairs
),
grid AS (
    SELECT sum_for, unnest((SELECT list(DISTINCT channel) FROM user_pairs)) AS channel FROM calendar
)
SELECT
    strftime(sum_for, '%Y%m')::INT AS year_month,
    day(sum_for)::INT AS day,
    grid.channel,
    sum(count(created_on)) OVER (PARTITION BY grid.channel ORDER BY sum_for)::BIGINT AS total,
    count(created_on) AS net_increase
FROM grid
LEFT JOIN user_pairs ON created_on = sum_for AND user_pairs.channel = grid.channel
GROUP BY sum_for, grid.channel
