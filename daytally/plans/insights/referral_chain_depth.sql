WITH RECURSIVE links AS (
    FROM register_refs WHERE status IN (1, 2) AND inviter_id <> invitee_id
),
parents AS (
    SELECT invitee_id AS user_id, arg_min(inviter_id, id) AS parent_id FROM links GROUP BY ALL
),
users AS (SELECT inviter_id AS user_id FROM links UNION SELECT invitee_id FROM links),
traced AS (
    SELECT user_id, user_id AS root_id, 0 AS depth FROM users ANTI JOIN parents USING (user_id)
    UNION ALL
    SELECT parents.user_id, root_id, depth + 1
    FROM traced
    JOIN parents ON parent_id = traced.user_id
)
SELECT user_id, parent_id, root_id, depth
FROM users
LEFT JOIN parents USING (user_id)
LEFT JOIN traced USING (user_id)
