-- How many other runs were under way when each run started.
--
-- Comparing runs with each other is quadratic. Here a run adds 1 at its start and takes it away
-- at its end, and the answer is the sum of all changes up to an instant. That sum is built from
-- earlier days, earlier minutes of the day and earlier instants of the minute, so no window sees
-- more than one minute of events. Runs that start at one instant are spread over lanes.
WITH runs AS (
    SELECT DISTINCT
        run_id,
        started_at,
        if(finished_at > started_at, finished_at, NULL) AS busy_until,
        pmod(hash(run_id), 1024) AS lane
    FROM job_runs
),
events AS (
    SELECT inline(array(
        named_struct('moment', started_at, 'lane', lane, 'change', nvl2(busy_until, 1, 0)),
        named_struct('moment', busy_until, 'lane', 0, 'change', -1)
    ))
    FROM runs
),
instants AS (
    SELECT
        moment,
        lane,
        cast(moment AS DATE) AS day,
        hour(moment) * 60 + minute(moment) AS minute,
        sum(change) AS change
    FROM events
    WHERE moment IS NOT NULL
    GROUP BY moment, lane
),
before_minute AS (
    SELECT
        day,
        minute,
        sum(change) AS change,
        sum(sum(change)) OVER (PARTITION BY day ORDER BY minute) - sum(change) AS earlier_minutes
    FROM instants
    GROUP BY day, minute
),
before_day AS (
    SELECT day, sum(sum(change)) OVER (ORDER BY day) - sum(change) AS earlier_days
    FROM before_minute
    GROUP BY day
),
under_way AS (
    SELECT
        moment AS started_at,
        lane,
        earlier_days + earlier_minutes + this_minute AS runs
    FROM (
        SELECT *, sum(change) OVER (PARTITION BY day, minute ORDER BY moment) AS this_minute
        FROM instants
    )
    JOIN (before_minute JOIN before_day USING (day)) USING (day, minute)
)
SELECT run_id, under_way.runs - nvl2(busy_until, 1, 0) AS running
FROM runs
JOIN under_way USING (started_at, lane)
