"""DuckDB reference queries that the tests use to verify the exact (non-approximate) parts of each plan's output."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT = _LOWER.format("coalesce(text, '')")

LICENSE_NAMES = rf"""
WITH names(phrase, label) AS (VALUES
    (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
    (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
        AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM runs JOIN names ON run[1] = phrase[1] AND run[1:len(phrase)] = phrase GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT} AS normalised FROM documents)
WINDOW same AS (PARTITION BY normalised)
"""

TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), runs AS (
    SELECT doc_id, place, word, lead(word) OVER along AS second, lead(word, 2) OVER along AS third
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM runs WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

MATCHING_URL_RULES = f"""
WITH rules(rule_host, prefix) AS (VALUES
    ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), parts AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || prefix, length(rule_host || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
