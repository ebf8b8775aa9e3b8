SELECT
    row_number() OVER (ORDER BY created_on DESC, ref_type)::INT AS position,
    strftime(created_on, '%Y%m')::INT AS year_month,
    day(created_on)::INT AS day,
    ref_type AS type,
    count(*) AS total,
    count(*) FILTER (status = 1) AS registered,
    count(*) FILTER (status = 2) AS activated
FROM good_invitations
WHERE created_on BETWEEN DATE '2015-03-01' AND DATE '2015-03-31'
GROUP BY created_on, ref_type
