SELECT
    CASE WHEN len(parts) = 2 AND NOT list_contains(parts, '') THEN lower(parts[2]) END AS domain,
    date_trunc('week', created_at)::DATE AS week_start,
    count(*) AS signups,
    count(*) FILTER (status = 1) AS active
FROM (SELECT *, string_split(trim(email, ' '), '@') AS parts FROM shop_users)
WHERE created_at IS NOT NULL
GROUP BY domain, week_start
