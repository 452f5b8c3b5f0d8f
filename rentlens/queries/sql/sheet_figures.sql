-- One row per sheet row within the postcode range and quarter, with parsed labels.
WITH words AS (
    SELECT *, lower(trim(dwelling, ' ')) AS folded, string_split(trim(dwelling, ' '), ' ') AS tokens
    FROM sheet_rows
    WHERE {{in_range: suburb}}
), parsed AS (
    SELECT dataset, snapshot_ts, is_newest, {{suburb: suburb}} AS suburb,
        CASE folded WHEN 'all dwellings' THEN 'All Dwellings' WHEN 'other' THEN 'Other' ELSE tokens[1] END AS dwelling_type,
        {{half_away: tokens[2]}} AS bedrooms,
        CASE folded WHEN 'all dwellings' THEN 'All' ELSE 'Detailed' END AS dwelling_scope,
        COLUMNS('^..._20..$')
    FROM words
), figures AS (
    SELECT * EXCLUDE (period), {{quarter: period}} AS quarter
    FROM (SELECT *, {{title: suburb}} AS listed_as FROM parsed)
    UNPIVOT INCLUDE NULLS (figure FOR period IN (COLUMNS('^..._20..$')))
)
SELECT *, make_date(quarter[1:4]::INT, 3 * quarter[7]::INT - 2, 1) AS quarter_date FROM figures
