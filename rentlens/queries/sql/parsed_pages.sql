WITH documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_pages),
judged AS (
    SELECT *, NOT coalesce(
        json_type(document) = 'OBJECT' AND coalesce(json_type(document, '$.results'), 'NULL') IN ('NULL', 'ARRAY')
        AND len(list_filter(json_type(document, '$.results[*]'), lambda kind: kind <> 'OBJECT')) = 0, false) AS malformed
    FROM documents
)
SELECT *, CASE WHEN NOT malformed THEN json_extract(document, '$.results[*]') END AS elements,
    CASE WHEN NOT malformed AND json_type(document, '$.total_count') IN ('UBIGINT', 'BIGINT')
        THEN try_cast(document ->> '$.total_count' AS BIGINT) END AS total_count
FROM judged
