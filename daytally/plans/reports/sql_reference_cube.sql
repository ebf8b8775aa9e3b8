SELECT
    grouping(ref_type, campaign, device)::INT AS rolled_up,
    ref_type,
    campaign,
    device,
    count(*) AS total,
    count(*) FILTER (status = 1) AS registered,
    count(*) FILTER (status = 2) AS activated,
    activated / total AS activation_rate
FROM register_refs
GROUP BY CUBE (ref_type, campaign, device)
HAVING count(*) > 0
