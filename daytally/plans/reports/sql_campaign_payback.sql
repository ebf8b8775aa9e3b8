WITH accepted AS (
    SELECT
        *,
        id = min(id) FILTER (invitee_id IS NOT NULL AND invitee_id IS DISTINCT FROM inviter_id)
            OVER (PARTITION BY invitee_id) AS wins
    FROM register_refs
    WHERE status IN (1, 2)
),
valued AS (
    SELECT campaign, reward, wins, count(orders.id) AS order_count, sum(fee) AS fee
    FROM accepted
    LEFT JOIN (FROM shop_orders WHERE status NOT IN (0, -6, -7)) AS orders
        ON buyer_id = if(wins, invitee_id, NULL) AND orders.created_at >= accepted.created_at::DATE
    GROUP BY accepted.id, campaign, reward, wins
)
SELECT
    campaign,
    count(*) FILTER (wins) AS users_won,
    count(*) FILTER (order_count > 0) AS buyers,
    coalesce(sum(reward), 0)::BIGINT AS reward,
    coalesce(sum(fee), 0)::BIGINT AS revenue
FROM valued
GROUP BY campaign
