WITH pairs AS (
    SELECT created_on, channel, 1 AS owned, 0 AS same_id FROM user_pairs
    UNION ALL
    SELECT created_on, channel, 0, 1
    FROM active_users
    JOIN good_profiles USING (id)
    WHERE channel IS NOT NULL
)
SELECT
    strftime(created_on, '%Y%m')::INT AS year_month,
    day(created_on)::INT AS day,
    channel,
    (sum(sum(owned)) OVER so_far)::BIGINT AS by_user_id,
    (sum(sum(same_id)) OVER so_far)::BIGINT AS by_profile_id,
    by_user_id - by_profile_id AS difference
FROM pairs
GROUP BY created_on, channel
WINDOW so_far AS (PARTITION BY channel ORDER BY created_on)
