WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        strlen(payload) >= 100 AND row_number() OVER ranked > 1 AS revisits,
        first_value(page_id) OVER ranked AS first_id
    FROM pages WINDOW ranked AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, first_id, NULL) AS refers_to,
    1 AS n_requests
FROM payloads
