-- Orders that were probably sent again under a new id, and whether they may have been paid twice.
-- A burst is a run of one buyer's orders at one shop, each at most 60 seconds after the one before.
-- Every order but the first of its burst is listed, with the id of that first one.
--
-- Orders in the same clock minute always share a burst, so bursts are found among one row per
-- minute. However many orders a buyer has at a shop, the calendar bounds what is sorted.
WITH orders AS (
    SELECT
        id,
        buyer_id,
        shop_id,
        fee,
        coalesce(is_paid(status), false) AS paid,
        struct(created_at, id) AS place,
        unix_date(date(created_at)) * 1440L + hour(created_at) * 60 + minute(created_at) AS minute
    FROM shop_orders
    WHERE buyer_id IS NOT NULL AND shop_id IS NOT NULL AND created_at IS NOT NULL
),
minutes AS (
    SELECT
        buyer_id,
        shop_id,
        minute,
        min(place) AS earliest,
        max(place) AS latest,
        min(place) FILTER (WHERE paid) AS earliest_paid
    FROM orders
    GROUP BY buyer_id, shop_id, minute
),
gaps AS (
    SELECT
        *,
        earliest.created_at - lag(latest.created_at) OVER in_time <= INTERVAL 60 SECONDS AS goes_on
    FROM minutes
    WINDOW in_time AS (PARTITION BY buyer_id, shop_id ORDER BY minute)
),
bursts AS (
    SELECT *, last(if(goes_on, NULL, earliest.id)) IGNORE NULLS OVER in_time AS first_id
    FROM gaps
    WINDOW in_time AS (PARTITION BY buyer_id, shop_id ORDER BY minute)
),
payments AS (
    SELECT *, min(earliest_paid) OVER (PARTITION BY buyer_id, shop_id, first_id) AS first_paid
    FROM bursts
)
SELECT id, first_id, buyer_id, shop_id, fee, paid AND first_paid < place AS paid_again
FROM orders
JOIN (SELECT * FROM payments WHERE latest.id <> first_id) USING (buyer_id, shop_id, minute)
WHERE id <> first_id
