"""DuckDB reference queries for validating the corpus operators that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS spelt
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), recurring AS (
    SELECT row_no, place FROM windows WHERE spelt IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, spelt) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM recurring) GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""
