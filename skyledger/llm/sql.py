"""DuckDB reference queries for the corpus results expressible in SQL. Written for clarity, not scale."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

BASE_QUALITY_STATISTICS = f"""
WITH parsed AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS first,
           unnest(list_transform(range(len(words) - 7), lambda i: array_to_string(words[i + 1 : i + 8], ' '))) AS phrase
    FROM parsed
), repeated AS (
    SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT position) AS n
    FROM (SELECT doc_id, unnest(range(first, first + 8)) AS position FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parsed LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1 : i + 5], ' '))
    ) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM lowered) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_of_pairs AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT source, target FROM overlaps_of_pairs JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""
