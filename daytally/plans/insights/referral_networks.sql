WITH RECURSIVE links AS (
    FROM register_refs WHERE status IN (1, 2) AND inviter_id <> invitee_id
),
edges AS (
    SELECT inviter_id AS a, invitee_id AS b FROM links
    UNION
    SELECT invitee_id, inviter_id FROM links
),
reached AS (
    SELECT a AS origin, a AS user_id FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = user_id AND b > origin
),
members AS (SELECT user_id, min(origin) AS network_id FROM reached GROUP BY user_id)
SELECT
    network_id,
    count(DISTINCT user_id) AS user_count,
    count(id) AS link_count,
    link_count - user_count + 1 AS surplus_links,
    coalesce(sum(reward), 0)::BIGINT AS reward
FROM members
LEFT JOIN links ON inviter_id = user_id
GROUP BY network_id
