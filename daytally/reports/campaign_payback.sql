-- What each invitation campaign offered in rewards for accepted invitations, against what the
-- users it won have paid since. A user is won by the first accepted invitation, by id, that names
-- them and is not their own, and their orders count from the day it was sent, if that is known.
-- Rewards count whether or not the invitation won anybody.
WITH accepted AS (
    SELECT id, inviter_id, invitee_id, campaign, reward, cast(created_at AS DATE) AS sent_on
    FROM register_refs
    WHERE status IN (1, 2)
),
won AS (
    SELECT invitee_id, min_by(campaign, id) AS campaign, min_by(sent_on, id) AS sent_on
    FROM accepted
    WHERE invitee_id IS NOT NULL AND invitee_id IS DISTINCT FROM inviter_id
    GROUP BY invitee_id
),
buyer_days AS (
    SELECT buyer_id, cast(created_at AS DATE) AS bought_on, sum(fee) AS fee
    FROM shop_orders
    WHERE is_paid(status)
    GROUP BY ALL
),
entries AS (
    SELECT campaign, 1 AS users, count(bought_on) > 0 AS bought, sum(fee) AS revenue, 0 AS reward
    FROM won
    LEFT JOIN buyer_days ON buyer_id = invitee_id AND bought_on >= sent_on
    GROUP BY invitee_id, campaign
    UNION ALL
    SELECT campaign, 0, false, 0, reward FROM accepted
)
SELECT
    campaign,
    sum(users) AS users_won,
    count_if(bought) AS buyers,
    coalesce(sum(reward), 0) AS reward,
    sum(revenue) AS revenue
FROM entries
GROUP BY campaign
