"""DuckDB SQL reference implementations of the exact corpus reports, used by the tests.

They compare raw strings where the operators compare hashes, and are intended for small tables only.
"""

_WHITESPACE = r"\x20\x09-\x0D"

# Deduplicate documents by id and text. Null ids sort last.
_TEXTS_CTE = """
    texts AS MATERIALIZED (
        SELECT row_number() OVER () AS entry, doc_id, coalesce(doc_id, 9223372036854775807) AS doc_key, text
        FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS text FROM documents)
    )
"""
_DOCUMENTS_JOIN_TEXTS = """
    documents JOIN texts
    ON documents.doc_id IS NOT DISTINCT FROM texts.doc_id AND coalesce(documents.text, '') = texts.text
"""


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _unnest_with_position_sql(list_expr: str, alias: str) -> str:
    """Build SQL that unnests ``list_expr`` per text, with the 1-based position ``place`` and list length ``size``."""
    return f"""
        SELECT entry, doc_key, unnest(items) AS {alias}, generate_subscripts(items, 1) AS place, len(items) AS size
        FROM (SELECT entry, doc_key, {list_expr} AS items FROM texts)
    """


def _words_sql(text_expr: str) -> str:
    return _unnest_with_position_sql(
        f"regexp_extract_all({text_expr}, '[^{_WHITESPACE}]+')", "word"
    )


def _word_window_sql(num_words: int) -> str:
    frame = f"ROWS BETWEEN CURRENT ROW AND {num_words - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY entry ORDER BY place {frame})"


LINE_DEDUP = f"""
    WITH {_TEXTS_CTE},
    lines AS (
        SELECT *, {_ascii_lower_sql(f"regexp_replace(line, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')")} AS line_key
        FROM ({_unnest_with_position_sql("string_split(text, chr(10))", "line")})
    ),
    verdicts AS (SELECT line_key, line_key <> '' AND count(DISTINCT entry) >= 10 AS goes FROM lines GROUP BY line_key),
    cleaned AS (
        SELECT entry, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
            string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes) AS kept
        FROM lines JOIN verdicts USING (line_key)
        GROUP BY entry
    )
    SELECT documents.doc_id, n_lines, n_dropped, sha256(coalesce(kept, '')) AS kept_sha256
    FROM {_DOCUMENTS_JOIN_TEXTS} JOIN cleaned USING (entry)
"""

SUBSTRING_DEDUP = f"""
    WITH {_TEXTS_CTE},
    windows AS (SELECT *, CASE WHEN place + 49 <= size THEN {_word_window_sql(50)} END AS passage FROM ({_words_sql("text")})),
    starts AS (
        SELECT *, passage IS NOT NULL AND doc_key > min(doc_key) OVER (PARTITION BY passage) AS repeats FROM windows
    ),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY entry ORDER BY place ROWS 49 PRECEDING) AS goes FROM starts
    ),
    cleaned AS (
        SELECT entry, count(*) AS n_words, count(*) FILTER (goes) AS n_removed,
            string_agg(word, ' ' ORDER BY place) FILTER (NOT goes) AS kept
        FROM covered
        GROUP BY entry
    )
    SELECT documents.doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
        sha256(coalesce(kept, '')) AS kept_sha256
    FROM {_DOCUMENTS_JOIN_TEXTS} LEFT JOIN cleaned USING (entry)
"""

JACCARD_GROUPS = f"""
    WITH RECURSIVE {_TEXTS_CTE},
    shingles AS MATERIALIZED (
        SELECT DISTINCT entry, shingle
        FROM (SELECT *, {_word_window_sql(5)} AS shingle FROM ({_words_sql(_ascii_lower_sql("text"))}))
        WHERE place = 1 OR place + 4 <= size
    ),
    sizes AS (SELECT entry, count(*) AS size FROM shingles GROUP BY entry),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.entry AS one, b.entry AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle)
            GROUP BY ALL
        )
        JOIN sizes a ON a.entry = one JOIN sizes b ON b.entry = other
        WHERE 100 * shared >= 80 * (a.size + b.size - shared)
    ),
    reached AS (
        SELECT entry, doc_id AS seen FROM texts
        UNION
        SELECT other, seen FROM reached JOIN links ON entry = one
    ),
    components AS (SELECT entry, min(seen) AS component_id FROM reached GROUP BY entry)
    SELECT documents.doc_id, coalesce(size, 0) AS n_shingles, component_id
    FROM {_DOCUMENTS_JOIN_TEXTS} JOIN components USING (entry) LEFT JOIN sizes USING (entry)
"""
