WITH unlisted AS (SELECT DISTINCT suburb, lower(suburb) AS a FROM suburb_label_audit WHERE outcome = 'unlisted'),
listed AS (SELECT DISTINCT suburb AS suggestion, lower(suburb) AS b FROM stg_suburbs WHERE suburb <> ''),
-- levenshtein counts bytes, of which one character has up to four.
near AS (SELECT * FROM unlisted JOIN listed ON abs(length(a) - length(b)) <= 1 WHERE a <> b AND levenshtein(a, b) <= 4),
pairs AS (
    SELECT DISTINCT suburb, suggestion FROM (SELECT *, unnest(range(length(a) + 1)) AS n FROM near)
    WHERE left(a, n) = left(b, n)
        AND (substr(a, n + 2) IN (substr(b, n + 1), substr(b, n + 2)) OR substr(a, n + 1) = substr(b, n + 2))
)
SELECT suburb, suggestion, count(suggestion) OVER (PARTITION BY suburb) AS candidates
FROM unlisted LEFT JOIN pairs USING (suburb)
