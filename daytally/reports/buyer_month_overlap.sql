-- Mailing lists of the paying buyers kept, lost and gained in the month that begins on
-- :first_day, against the month before, and of those in either. One scan serves all four.
WITH buyers AS (
    SELECT
        buyer_id,
        bool_or(created_at < :first_day) AS bought_before,
        bool_or(created_at >= :first_day) AS bought_after
    FROM shop_orders
    WHERE is_paid(status)
        AND buyer_id IS NOT NULL
        AND created_at >= add_months(:first_day, -1)
        AND created_at < add_months(:first_day, 1)
    GROUP BY buyer_id
)
SELECT
    explode(array(
        'either',
        CASE WHEN NOT bought_after THEN 'lost' WHEN bought_before THEN 'kept' ELSE 'gained' END
    )) AS list_name,
    buyer_id
FROM buyers
