-- Invitation outcomes for every combination of type, campaign and device. rolled_up adds 4, 2 and
-- 1 for those of the three that are summed over. The cube copies counts, not invitations.
WITH cells AS (
    SELECT
        ref_type,
        campaign,
        device,
        count(*) AS total,
        count_if(status = 1) AS registered,
        count_if(status = 2) AS activated
    FROM register_refs
    GROUP BY ALL
)
SELECT
    cast(grouping_id() AS INT) AS rolled_up,
    ref_type,
    campaign,
    device,
    sum(cells.total) AS total,
    sum(cells.registered) AS registered,
    sum(cells.activated) AS activated,
    sum(cells.activated) / sum(cells.total) AS activation_rate
FROM cells
GROUP BY CUBE (ref_type, campaign, device)
