SELECT *, malformed_pages + repeated_pages + missing_pages = 0 AND records IS NOT DISTINCT FROM reported_total AS is_complete
FROM (
    SELECT feed, file_name, count(*) AS pages, count(*) FILTER (malformed) AS malformed_pages,
        count(*) - count(DISTINCT page_offset) AS repeated_pages,
        len(generate_series(0, max(page_offset), 100))
            - len(list_intersect(generate_series(0, max(page_offset), 100), list(page_offset::BIGINT))) AS missing_pages,
        coalesce(sum(len(elements)), 0)::BIGINT AS records, max(total_count) AS reported_total
    FROM parsed_pages GROUP BY feed, file_name
)
