"""Naive DuckDB SQL reference implementations for cross-checking the parts of the corpus queries that need no model."""

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS first,
        unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS phrase
    FROM texts
), repeated AS (
    SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(first, first + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.first, found.first + found.width)) AS place
    FROM windows found JOIN windows item USING (phrase) WHERE item.is_item AND NOT found.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""

SITE_POLICY_MATCHES_SQL = r"""
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
        translate(parts['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts['path'] AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
