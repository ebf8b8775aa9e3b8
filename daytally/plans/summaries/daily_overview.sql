WITH entries AS (
    SELECT 'item' AS kind, created_on, order_id, fee, paid FROM good_items
    UNION ALL BY NAME
    SELECT 'invitation' AS kind, created_on, status FROM good_invitations
    UNION ALL BY NAME
    SELECT 'user' AS kind, created_on FROM user_pairs
)
SELECT
    created_on AS sum_for,
    coalesce(sum(fee), 0)::BIGINT AS gmv,
    coalesce(sum(fee) FILTER (paid), 0)::BIGINT AS deal,
    count(DISTINCT order_id) FILTER (paid) AS deal_order,
    count(*) FILTER (kind = 'invitation') AS invitations,
    count(*) FILTER (status = 2) AS activated,
    count(*) FILTER (kind = 'user') AS new_users,
    sum(new_users) OVER (ORDER BY created_on)::BIGINT AS total_users
FROM entries
GROUP BY created_on
