"""Unoptimised DuckDB SQL reference queries for the deduplication and contamination reports."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_BARE_WORDS = (
    r"regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D[:punct:]]+')"
)
_SHINGLES = """list_distinct([
    array_to_string(words[place:place + 4], ' ')
    FOR place IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)
])"""
_NGRAMS_OF_WIDTH = """list_distinct([
    array_to_string(words[place:place + width - 1], ' ')
    FOR place IN range(1, len(words) - width + 2)
])"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER (equal ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER equal AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, coalesce(length(text), 0) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW equal AS (PARTITION BY content)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, {_SHINGLES} AS shingles
    FROM (SELECT doc_id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT DISTINCT item_id, {_BARE_WORDS} AS words, least(len(words), 5) AS width
    FROM benchmark
    WHERE width > 0
), wanted AS (
    SELECT item_id, len({_NGRAMS_OF_WIDTH}) AS size, unnest({_NGRAMS_OF_WIDTH}) AS shingle FROM items
), held AS (
    SELECT doc_id, unnest({_NGRAMS_OF_WIDTH}) AS shingle
    FROM (SELECT doc_id, {_BARE_WORDS} AS words FROM documents), (SELECT DISTINCT width FROM items)
), matches AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       first(item_id ORDER BY share DESC, item_id) AS item_id,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead = 20 AS is_whole,
           string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
           is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows
), judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
