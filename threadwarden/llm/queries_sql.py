"""Naive DuckDB SQL reference implementations of the deduplication queries."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, coalesce({_WORDS_SQL.format(text="text")}, []) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
judged AS (
    SELECT doc_id, place, word, removed.place IS NOT NULL AS gone,
        lag(removed.place) OVER (PARTITION BY doc_id ORDER BY place) IS NULL AS follows_kept
    FROM words LEFT JOIN removed USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
    count(word) FILTER (gone AND follows_kept)::INTEGER AS n_spans
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS goal FROM docs
    UNION
    SELECT links.doc_id, goal FROM links JOIN reached ON reached.doc_id = other
    WHERE goal < links.doc_id
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(goal) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
