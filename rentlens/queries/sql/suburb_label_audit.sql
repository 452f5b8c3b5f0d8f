WITH labels AS (
    SELECT dataset, suburb AS label, count(*) AS sheet_rows FROM sheet_rows WHERE is_newest GROUP BY ALL
), cleaned AS (
    SELECT *, nullif(regexp_extract(label, '[0-9]+'), '') AS first_digits, {{suburb: label}} AS suburb FROM labels
), matched AS (
    SELECT c.*, count(s.suburb) AS list_matches
    FROM cleaned c LEFT JOIN stg_suburbs s ON s.suburb = {{title: c.suburb}} GROUP BY ALL
)
SELECT *, CASE WHEN label IS NULL THEN 'no_label' WHEN NOT {{in_range: label}} THEN 'out_of_range'
    WHEN list_matches = 0 THEN 'unlisted' ELSE 'kept' END AS outcome
FROM matched
