WITH states AS (
    SELECT 'first' AS state, * FROM good_items QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
    UNION ALL
    SELECT 'last', * FROM good_items QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
days AS (
    SELECT created_on, 'last' AS state FROM states UNION SELECT created_on, state FROM states
),
summaries AS (
    SELECT
        state,
        strftime(created_on, '%Y%m')::INT AS year_month,
        day(created_on)::INT AS day,
        coalesce(sum(fee), 0)::BIGINT AS gmv,
        count(DISTINCT order_id) AS gross_order,
        coalesce(sum(quantity), 0)::BIGINT AS gross_item,
        coalesce(sum(fee) FILTER (paid), 0)::BIGINT AS deal,
        (sum(fee) FILTER (paid) // count(DISTINCT order_id) FILTER (paid))::BIGINT AS per_order,
        count(DISTINCT order_id) FILTER (paid) AS deal_order,
        coalesce(sum(quantity) FILTER (paid), 0)::BIGINT AS deal_item
    FROM days
    LEFT JOIN states USING (created_on, state)
    GROUP BY created_on, state
)
SELECT * EXCLUDE (state), count(*) = 1 AS restated
FROM summaries
GROUP BY ALL
HAVING bool_or(state = 'last')
