"""Brute-force DuckDB reference queries for the corpus reports that can be expressed in SQL."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = "coalesce(text, '')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORDS = rf"regexp_extract_all({_ASCII_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER.format(_TEXT)}, {_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 85 * (a.size + b.size - overlap)
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, root FROM reached JOIN links ON one = doc_id WHERE root < other
)
SELECT doc_id, size AS n_shingles, min(root) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 3
              AND doc_id < max(doc_id) OVER (PARTITION BY key) AS dropped
    FROM (SELECT *, {_ASCII_LOWER.format(_STRIPPED_LINE)} AS key FROM lines)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width
    FROM benchmark WHERE width > 0
), windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS gram
    FROM items
), worded AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), grams AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS gram
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM worded)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM grams JOIN windows USING (gram)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# Covers only the quality report columns that do not depend on a fitted estimate.
TEXT_STATISTICS = f"""
WITH parts AS (
    SELECT doc_id, {_TEXT} AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6), lambda i: words[i:i + 7])) AS gram
    FROM parts
), repeats AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 8))
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(*) FROM repeats WHERE repeats.doc_id = parts.doc_id) AS n_repeat_words,
       n_words < 20 OR 100 * (SELECT count(*) FROM repeats WHERE repeats.doc_id = parts.doc_id)
           > 30 * n_words AS base_failed
FROM parts
"""
