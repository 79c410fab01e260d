"""Brute-force reference implementations of the corpus reports in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from tablewright.llm.quality import STOP_WORDS

_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = r"[\x20\x09-\x0D]"
_LOWERCASE_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_STOP_WORDS = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

# Use the row number as a surrogate key, because ids may be null or duplicated.
_TEXTS_CTE = """
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text FROM documents
)"""


def _explode_words_sql(table: str, text_expr: str, pattern: str, width: int) -> str:
    """Build SQL that explodes each text into one row per ``word``.

    ``place`` is the word's 1-based position, and ``ahead`` lists up to ``width`` words starting there.
    """
    return f"""
    SELECT *, list(word) OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS ahead
    FROM (
        SELECT n, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT n, regexp_extract_all({text_expr}, '{pattern}') AS found FROM {table})
    )"""


NEAR_DUPLICATE_REPORT_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE},
shingles AS MATERIALIZED (
    SELECT DISTINCT n, array_to_string(ahead, ' ') AS shingle
    FROM ({_explode_words_sql("texts", _LOWERCASE_TEXT, _NON_SPACE, 3)})
    WHERE len(ahead) = 3 OR place = 1
),
sizes AS (
    SELECT n, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (n) GROUP BY ALL
),
pairs AS (
    SELECT a.n AS one, b.n AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.doc_id, b.doc_id AS partner
    FROM pairs JOIN sizes a ON a.n = one JOIN sizes b ON b.n = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
),
firsts AS (SELECT doc_id, min(partner) AS smallest FROM reached GROUP BY doc_id)
SELECT doc_id, size AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       coalesce(smallest = doc_id, true) AS kept
FROM sizes LEFT JOIN firsts USING (doc_id)
"""

QUALITY_REPORT_SQL = rf"""
WITH {_TEXTS_CTE},
repeated_windows AS (
    SELECT n, place FROM ({_explode_words_sql("texts", "text", _NON_SPACE, 8)})
    WHERE len(ahead) = 8 QUALIFY count(*) OVER (PARTITION BY n, ahead) > 1
),
repeats AS (
    SELECT n, count(DISTINCT covered) AS n_covered
    FROM (SELECT n, unnest(range(place, place + 8)) AS covered FROM repeated_windows) GROUP BY n
),
counts AS (
    SELECT doc_id, text, words, lines, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(text, '{_SPACE}', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '!')) AS n_exclamations,
           len([w FOR w IN words IF list_contains([{_STOP_WORDS}], w)]) AS n_stop_words,
           len([l FOR l IN lines IF regexp_matches(l, '^{_SPACE}*[-*•]{_SPACE}')]) AS n_bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…){_SPACE}*$')]) AS n_ellipses
    FROM (
        SELECT *, regexp_extract_all(text, '{_NON_SPACE}') AS words,
               [l FOR l IN split(text, chr(10)) IF regexp_matches(l, '{_NON_SPACE}')] AS lines
        FROM texts LEFT JOIN repeats USING (n)
    )
),
judged AS (
    SELECT *, concat_ws(
        ',',
        IF(n_words < 20, 'n_words', NULL),
        IF(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'mean_word_length', NULL),
        IF(100 * n_symbols > 10 * n_words, 'symbols_per_word', NULL),
        IF(100 * n_exclamations > 20 * n_words, 'exclamations_per_word', NULL),
        IF(100 * n_stop_words < 2 * n_words, 'stop_word_share', NULL),
        IF(100 * n_repeat_words > 30 * n_words, 'repeated_word_share', NULL),
        IF(100 * n_dup_lines > 50 * n_lines, 'duplicate_line_share', NULL),
        IF(100 * n_bullets > 90 * n_lines, 'bullet_line_share', NULL),
        IF(100 * n_ellipses > 30 * n_lines, 'ellipsis_line_share', NULL)
    ) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       broken_rules = '' AS kept, broken_rules
FROM judged
"""

CONTAMINATION_REPORT_SQL = f"""
WITH {_TEXTS_CTE},
items AS MATERIALIZED (
    SELECT row_number() OVER () AS n, item_id::VARCHAR AS item_id, text FROM benchmark
),
windows AS MATERIALIZED (
    SELECT DISTINCT item_id, len(ahead) AS size, array_to_string(ahead, ' ') AS passage
    FROM ({_explode_words_sql("items", _LOWERCASE_TEXT, _ALPHANUMERIC, 13)}) JOIN items USING (n)
    WHERE len(ahead) = 13 OR place = 1
),
passages AS (
    SELECT n, place, array_to_string(ahead[1:size], ' ') AS passage
    FROM ({_explode_words_sql("texts", _LOWERCASE_TEXT, _ALPHANUMERIC, 13)})
    JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
),
hits AS (
    SELECT n, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (
        SELECT n, item_id, unnest(range(place, place + size)) AS hit
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY n
)
SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT}, '{_ALPHANUMERIC}')) AS n_words,
       coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM texts LEFT JOIN hits USING (n)
"""
