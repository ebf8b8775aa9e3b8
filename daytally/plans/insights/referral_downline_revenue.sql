WITH RECURSIVE links AS (
    FROM register_refs WHERE status IN (1, 2) AND inviter_id <> invitee_id
),
parents AS (
    SELECT invitee_id AS user_id, arg_min(inviter_id, id) AS parent_id FROM links GROUP BY ALL
),
ancestry AS (
    SELECT user_id AS member, parent_id AS ancestor FROM parents
    UNION
    SELECT member, parent_id FROM ancestry JOIN parents ON user_id = ancestor
),
spending AS (
    SELECT buyer_id, sum(fee) AS fee FROM shop_orders WHERE status NOT IN (0, -6, -7) GROUP BY ALL
)
SELECT
    ancestor AS user_id,
    count(*) FILTER (parent_id = ancestor) AS direct_users,
    count(*) AS downline_users,
    coalesce(sum(fee), 0)::BIGINT AS downline_fee
FROM ancestry
JOIN parents ON parents.user_id = member
LEFT JOIN spending ON buyer_id = member
WHERE member <> ancestor
GROUP BY ancestor
