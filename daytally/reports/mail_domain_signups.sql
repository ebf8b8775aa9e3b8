-- Sign-ups per mail domain and week, from Monday. Malformed addresses have a null domain.
WITH accounts AS (
    SELECT
        regexp_extract(trim(email), r'\A[^@]+@([^@]+)\z') AS host,
        cast(created_at AS DATE) AS created_on,
        status
    FROM shop_users
    WHERE created_at IS NOT NULL
)
SELECT
    if(host = '', NULL, lower(host)) AS domain,
    date_sub(created_on, weekday(created_on)) AS week_start,
    count(*) AS signups,
    count_if(status = 1) AS active
FROM accounts
GROUP BY ALL
