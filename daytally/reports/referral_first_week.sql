-- What the invitee of each accepted invitation paid for in the 168 hours after it.
--
-- Joining on the user would pair each of their invitations with each of their orders. Instead the
-- start and the end of each week are marked on the user's timeline, and the week's total is the
-- difference between the running totals at the two marks. The timeline is cut into hours, and
-- marks at one instant are spread over lanes, so no task gets all of a busy user.
WITH marks AS (
    SELECT id AS ref_id, ref_type, invitee_id AS user_id, moment, sign, pmod(hash(id), 1024) AS lane
    FROM register_refs
    LATERAL VIEW stack(2, created_at, -1, created_at + INTERVAL 168 HOURS, 1) AS moment, sign
    WHERE status IN (1, 2) AND invitee_id IS NOT NULL AND created_at IS NOT NULL
),
entries AS (
    SELECT user_id, moment, lane, 0 AS orders, 0 AS fee FROM marks
    UNION ALL
    -- Orders take the last lane: a mark sees only what came strictly before it.
    SELECT buyer_id, created_at, 1024, 1, coalesce(fee, 0)
    FROM shop_orders
    WHERE is_paid(status) AND buyer_id IS NOT NULL AND created_at IS NOT NULL
),
timed AS (
    SELECT *, unix_date(cast(moment AS DATE)) * 24 + hour(moment) AS hour FROM entries
),
timeline AS (
    SELECT user_id, hour, moment, lane, sum(orders) AS orders, sum(fee) AS fee
    FROM timed
    GROUP BY ALL
),
earlier_hours AS (
    SELECT
        user_id,
        hour,
        (sum(orders) OVER hours) - orders AS earlier_orders,
        (sum(fee) OVER hours) - fee AS earlier_fee
    FROM (SELECT user_id, hour, sum(orders) AS orders, sum(fee) AS fee FROM timed GROUP BY ALL)
    WINDOW hours AS (PARTITION BY user_id ORDER BY hour)
),
running AS (
    SELECT
        user_id,
        moment,
        lane,
        earlier_orders + sum(orders) OVER instants AS orders_so_far,
        earlier_fee + sum(fee) OVER instants AS fee_so_far
    FROM timeline
    JOIN earlier_hours USING (user_id, hour)
    WINDOW instants AS (PARTITION BY user_id, hour ORDER BY moment, lane)
)
SELECT
    ref_id,
    ref_type,
    sum(sign * orders_so_far) AS order_count,
    sum(sign * fee_so_far) AS revenue
FROM marks
JOIN (SELECT * FROM running WHERE lane < 1024) USING (user_id, moment, lane)
GROUP BY ref_id, ref_type
