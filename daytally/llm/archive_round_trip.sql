WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        if(strlen(html) >= 100, min(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
