SELECT
    201503 AS year_month,
    10 AS day,
    channel,
    count(*) FILTER (created_on <= DATE '2015-03-10') AS total,
    count(*) FILTER (created_on = DATE '2015-03-10') AS net_increase
FROM active_users
JOIN good_profiles ON good_profiles.user_id = active_users.id
WHERE channel IS NOT NULL
GROUP BY channel
