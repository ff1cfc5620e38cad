"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from flowsieve.llm.queries import BLOCKED_HOST_WORDS, SITE_RULES


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


# Covers only the columns of ``license_notices`` that do not depend on fuzzy matches.
EXACT_LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, place,
        CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
            WHEN [word, lead(word) OVER onwards, lead(word, 2) OVER onwards] = ['general', 'public', 'license']
            THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""

URL_VERDICTS = f"""
WITH addresses AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
by_site AS (
    SELECT page_id, max_by(site || section, length(site || section)) AS rule,
        max_by(action, length(site || section)) AS action
    FROM addresses JOIN (VALUES {", ".join(map(repr, SITE_RULES))}) rules(action, site, section)
        ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
    GROUP BY page_id
),
by_word AS (
    SELECT page_id, '*^' || first(word ORDER BY length(word) DESC, word DESC) || '^*' AS pattern
    FROM (SELECT page_id, unnest(regexp_extract_all(host, '[a-z0-9]+')) AS word FROM addresses)
    WHERE word IN {BLOCKED_HOST_WORDS!r} AND page_id NOT IN (SELECT page_id FROM by_site) GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(action, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM addresses LEFT JOIN by_site USING (page_id) LEFT JOIN by_word USING (page_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
"""
