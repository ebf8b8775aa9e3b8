-- Every shop's ledger of paid items, with its fee so far and its fee of the last 24 hours.
--
-- A shop of ordinary size is one window of a few megabytes at most. A window over a large shop
-- would sort it in one task, so it is cut into cells. A cell is one instant and one block of 4,096
-- ids, so even items that share an instant are spread. It opens with an entry that has no id and
-- brings the shop's totals forward. Either way, an item is shuffled once.
--
-- A cell's fee enters both totals at its instant and leaves the trailing one just after 24 hours,
-- which makes both of them running sums. Those are built from earlier hours and earlier cells of
-- the hour.
WITH items AS (
    SELECT id, shop_id, created_at AS moment, shiftright(id, 12) AS block, coalesce(fee, 0) AS fee
    FROM order_items
    WHERE is_paid(status) AND shop_id IS NOT NULL AND created_at IS NOT NULL
),
-- The limit bounds the broadcast. A shop beyond it has under 1 / 100,000 of the items.
large_shops AS (
    SELECT shop_id, count(*) AS size
    FROM items
    GROUP BY shop_id
    HAVING size > 50000
    ORDER BY size DESC, shop_id
    LIMIT 100000
),
marked AS (
    SELECT /*+ BROADCAST(large_shops) */ items.*, size IS NOT NULL AS is_large
    FROM items
    LEFT JOIN large_shops USING (shop_id)
),
cells AS (
    SELECT shop_id, moment, block, sum(fee) AS fee
    FROM marked
    WHERE is_large
    GROUP BY ALL
),
changes AS (
    SELECT
        shop_id,
        change.*,
        unix_date(cast(change.moment AS DATE)) * 24 + hour(change.moment) AS hour
    FROM cells
    LATERAL VIEW inline(array(
        (moment, block, fee, fee AS net_fee),
        (
            moment + INTERVAL 24 HOURS 1 MICROSECOND AS moment,
            NULL AS block, 0L AS fee, -fee AS net_fee
        )
    )) change
),
earlier_hours AS (
    SELECT
        shop_id,
        hour,
        (sum(fee) OVER hours) - fee AS earlier_fee,
        (sum(net_fee) OVER hours) - net_fee AS earlier_net_fee
    FROM (SELECT shop_id, hour, sum(fee) AS fee, sum(net_fee) AS net_fee FROM changes GROUP BY ALL)
    WINDOW hours AS (PARTITION BY shop_id ORDER BY hour)
),
cell_totals AS (
    SELECT
        shop_id,
        moment,
        block,
        earlier_fee - fee
            + sum(fee) OVER (PARTITION BY shop_id, hour ORDER BY moment, block) AS fee_before,
        earlier_net_fee
            + sum(net_fee) OVER (PARTITION BY shop_id, hour ORDER BY moment) AS trailing_fee
    FROM changes
    JOIN earlier_hours USING (shop_id, hour)
),
entries AS (
    SELECT
        shop_id,
        if(is_large, moment, NULL) AS cell_moment,
        if(is_large, block, NULL) AS cell_block,
        moment,
        id,
        fee,
        NULL AS cell_trailing_fee
    FROM marked
    UNION ALL
    SELECT shop_id, moment, block, moment, NULL, fee_before, trailing_fee
    FROM cell_totals
    WHERE block IS NOT NULL
),
ledger AS (
    SELECT
        id,
        shop_id,
        sum(fee) OVER through_item AS running_fee,
        coalesce(
            max(cell_trailing_fee) OVER through_instant,
            (sum(fee) OVER through_instant) - coalesce(sum(fee) OVER expired, 0)
        ) AS trailing_fee
    FROM entries
    WINDOW
        through_item AS (PARTITION BY shop_id, cell_moment, cell_block ORDER BY moment, id),
        through_instant AS (PARTITION BY shop_id, cell_moment, cell_block ORDER BY moment),
        expired AS (
            PARTITION BY shop_id, cell_moment, cell_block ORDER BY moment
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 24 HOURS 1 MICROSECOND PRECEDING
        )
)
SELECT * FROM ledger WHERE id IS NOT NULL
