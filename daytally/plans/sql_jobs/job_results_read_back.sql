WITH documents AS (
    SELECT DISTINCT run_id, rowid, try_cast(result AS JSON) AS doc
    FROM job_results
    WHERE rowid <> '1'
),
members AS (
    SELECT
        run_id,
        if(json_type(doc, '$.label') = 'VARCHAR', doc ->> '$.label', NULL) AS label,
        if(json_type(doc, '$.n') LIKE '%BIGINT', try_cast(doc ->> '$.n' AS BIGINT), NULL) AS n,
        if(json_type(doc, '$.fee') LIKE '%BIGINT', try_cast(doc ->> '$.fee' AS BIGINT), NULL) AS fee
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    run_id,
    label,
    count(*) AS row_count,
    coalesce(sum(n), 0)::BIGINT AS n,
    coalesce(sum(fee), 0)::BIGINT AS fee
FROM members
GROUP BY run_id, label
