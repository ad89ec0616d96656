"""DuckDB SQL reference implementations of the corpus queries that have exact results.

These statements use brute-force comparisons. They share no code with the operators and are not
intended for large datasets.
"""

_WORD = r"'[^\x20\x09-\x0D]+'"
_UNPUNCTUATED_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT = "coalesce(text, '')"
_FOLDED_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_windows_sql(width: str) -> str:
    """Return SQL that lists every n-gram of length ``width`` in ``words``, joined by spaces."""
    starts = f"range(1, len(words) - {width} + 2)"
    return f"list_transform({starts}, lambda n: array_to_string(words[n : n + {width} - 1], ' '))"


ARCHIVE_ROUND_TRIP = """
    WITH measured AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY html), page_id) AS original
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           if(original = page_id, 'response', 'revisit') AS record_type,
           nullif(original, page_id) AS refers_to
    FROM measured"""

REPEATED_PASSAGES = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
               unnest({_word_windows_sql("35")}) AS passage
        FROM split),
    repeated AS (
        SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM placed),
    judged AS (
        SELECT *, bool_or(starts_repeat)
                  OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM repeated)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

SIMILAR_LINES = f"""
    WITH lines AS (
        SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
               list_distinct(regexp_extract_all(line, {_WORD})) AS words
        FROM (SELECT doc_id, unnest(range(len(parts)))::INT AS line_no, unnest(parts) AS line
              FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))),
    members AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
    matched AS (
        SELECT later.place FROM members later
        JOIN members earlier ON earlier.word = later.word AND earlier.place < later.place
        GROUP BY later.place, earlier.place, later.size, earlier.size
        HAVING 9 * count(*) >= 4 * (later.size + earlier.size)),
    judged AS (SELECT *, place IN (FROM matched) AS removed FROM lines)
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed),
                    any_value(text)[:0]) AS text,
           count(*) FILTER (len(words) > 0) AS n_lines, count(*) FILTER (removed) AS n_removed,
           coalesce(list(line_no ORDER BY line_no) FILTER (removed), []) AS removed_lines
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, if(len(words) < 2, words, list_distinct({_word_windows_sql("2")})) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_FOLDED_TEXT}, {_WORD}) AS words FROM documents)),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT one.doc_id, other.doc_id AS other_id
        FROM members one JOIN members other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached)
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
           doc_id = min(reached) AS kept
    FROM sets JOIN reach USING (doc_id) GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all({_FOLDED_TEXT}, {_UNPUNCTUATED_WORD}) AS words
        FROM documents),
    items AS (
        SELECT item_id, regexp_extract_all({_FOLDED_TEXT}, {_UNPUNCTUATED_WORD}) AS words,
               least(len(words), 13) AS width
        FROM benchmark WHERE width > 0),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
        FROM (SELECT doc_id, width, unnest(range(len(words))) AS place,
                     unnest({_word_windows_sql("width")}) AS passage
              FROM split, (SELECT DISTINCT width FROM items))
        JOIN (SELECT item_id, unnest({_word_windows_sql("width")}) AS passage FROM items) USING (passage))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
