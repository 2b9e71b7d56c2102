"""DuckDB SQL reference implementations of the exact reports in ``queries``.

They enumerate every shingle and window without hashing, prefiltering or minimisers, so they are only suitable for
small corpora. Ids must be unique and non-null.
"""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _explode_words_sql(table: str, key: str, text: str, word_regex: str) -> str:
    """Build a subquery with one row per word, its one-based position (``place``) and its text's ``n_words``."""
    return f"""(
    SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT {key}, regexp_extract_all({text}, {word_regex}) AS words FROM {table}))"""


def _word_window_sql(length: int | str, owner: str) -> str:
    """Build a window expression that concatenates up to ``length`` words of a text, starting at the current row."""
    window_spec = f"PARTITION BY {owner} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length} - 1 FOLLOWING"
    return f"string_agg(word, ' ') OVER ({window_spec})"


JACCARD_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, {_word_window_sql(4, "doc_id")} AS shingle
    FROM {_explode_words_sql("documents", "doc_id", _LOWERED, _SPACED_WORD)} QUALIFY place <= greatest(n_words - 3, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
    GROUP BY here, there, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY ALL"""

REPEATED_WORDS = f"""
WITH windows AS (
    SELECT *, {_word_window_sql(35, "doc_id")} AS passage FROM {_explode_words_sql("documents", "doc_id", _TEXT, _SPACED_WORD)}),
judged AS (SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

CONTAMINATION = f"""
WITH items AS (SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item_id, text FROM benchmark),
tests AS (
    SELECT item_id, least(n_words, 10) AS width, {_word_window_sql(10, "item_no")} AS passage
    FROM {_explode_words_sql("items", "item_no, item_id", _LOWERED, _PLAIN_WORD)} QUALIFY place <= greatest(n_words - 9, 1)),
starts AS (
    SELECT *, unnest((SELECT list(DISTINCT width) FROM tests)) AS width
    FROM {_explode_words_sql("documents", "doc_id", _LOWERED, _PLAIN_WORD)}),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT doc_id, place, {_word_window_sql("width", "doc_id, width")} AS passage FROM starts)
    JOIN tests USING (passage))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(regexp_extract_all({_LOWERED}, {_PLAIN_WORD})) AS n_words FROM documents)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
