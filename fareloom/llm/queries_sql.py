"""DuckDB reference queries for validating the results of ``fareloom.llm.queries`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWER_TEXT}, {_PLAIN_WORD}) AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_PLAIN_WORD}) AS words, least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), placed AS (
    SELECT row_no, size, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM docs, (SELECT DISTINCT size FROM windows)
), passages AS (
    SELECT row_no, size, place, string_agg(word, ' ')
        OVER (PARTITION BY row_no, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS passage
    FROM placed
), hits AS (
    SELECT row_no, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item))) AS found
    FROM (
        SELECT row_no, item, unnest(range(place, place + size)) AS place
        FROM passages JOIN windows USING (passage, size)
    ) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

ARCHIVED_RECORDS = """
SELECT page_id, strlen(payload) AS payload_bytes,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)
"""

TEXT_MEASURES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD}) AS words
    FROM documents
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS triple
    FROM (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs)
    WINDOW own AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS repeats
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY row_no
), lines AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS copies
    FROM (SELECT row_no, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, {_WORD}) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(copies, 0) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no) LEFT JOIN lines USING (row_no)
"""
