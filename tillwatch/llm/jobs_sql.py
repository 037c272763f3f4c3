"""Brute-force DuckDB reference queries for the word-based deduplication jobs, enumerating every window and pair."""

_WORD = r"[^\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(translate(text, '{_CAPITALS}', '{_CAPITALS.lower()}'), '{_WORD}') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
    ),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
    )
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_WORD_WINDOWS = "[{place: i, spelling: array_to_string(words[i:i + 49], ' ')} FOR i IN range(1, len(words) - 48)]"

WORDS_LEFT_PER_DOCUMENT = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD}') AS words FROM documents),
    late AS (
        SELECT doc_id, place
        FROM (SELECT doc_id, unnest({_WORD_WINDOWS}, recursive := true) FROM split)
        QUALIFY min(doc_id) OVER (PARTITION BY spelling) < doc_id
    ),
    removed AS (
        SELECT doc_id, list(DISTINCT place) AS places
        FROM (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM late) GROUP BY doc_id
    ),
    cut AS (
        SELECT doc_id, words, list_filter(words, lambda word, i: NOT list_contains(coalesce(places, []), i)) AS kept
        FROM split LEFT JOIN removed USING (doc_id)
    )
    SELECT doc_id, len(words) AS n_words, len(words) - len(kept) AS n_removed,
           sha256(coalesce(array_to_string(kept, ' '), '')) AS kept_sha256
    FROM cut
"""
