"""DuckDB SQL equivalents of the queries in :mod:`threadwarden.plans.abbreviations`."""

from threadwarden.plans.shared_sql import vocabulary_sql, tfidf_weights_sql

_SOUND = """coalesce(0 <= start_index AND start_index < end_index AND end_index <= length(cmt)
                AND cmt[start_index::BIGINT + 1 : end_index] = abb, false)"""

MERGE_ABBREVIATION_EXAMPLES = f"""
SELECT example_id, row_number() OVER (ORDER BY sheet, example_id) - 1 AS merged_index, split_name,
       abb, start_index, end_index, cmt, origin, {_SOUND} AS sound
FROM (SELECT *, coalesce(list_position(['train', 'dev', 'test'], split_name), 4) AS sheet
      FROM abbreviation_examples
      QUALIFY row_number() OVER (PARTITION BY abb, start_index, end_index, cmt, origin
                                 ORDER BY sheet DESC, example_id DESC) = 1)"""

_VOCABULARY = f"""merged AS ({MERGE_ABBREVIATION_EXAMPLES}),
contexts AS (SELECT example_id AS doc, cmt AS body FROM merged WHERE cmt IS NOT NULL),
vocabulary AS ({vocabulary_sql("contexts")})"""

TFIDF_VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

ABBREVIATION_FEATURES = f"""
WITH {_VOCABULARY},
codes AS (SELECT abb, row_number() OVER (ORDER BY abb) - 1 AS code
          FROM abbreviation_examples WHERE abb IS NOT NULL GROUP BY abb),
kept AS (SELECT *, (SELECT count(*) FROM codes) AS k FROM merged WHERE sound)
SELECT example_id, code::INT AS feature_index, 1::DOUBLE AS feature_value
FROM kept JOIN codes USING (abb)
UNION ALL
SELECT example_id, (k + unnest(range(start_index, least(end_index, 8000))))::INT, 1 FROM kept
UNION ALL
SELECT example_id, (k + 8000 + term_index)::INT, weight
FROM kept JOIN ({tfidf_weights_sql("contexts")}) ON doc = example_id"""

_OCCURRENCES = """
SELECT comment_text AS cmt, abb, (stop - length(abb))::INT AS start_index, stop::INT AS end_index
FROM (SELECT *, sum(length(abb) + 1) OVER (PARTITION BY comment_text ORDER BY place) - 1 AS stop
      FROM (SELECT comment_text, unnest(pieces) AS abb, generate_subscripts(pieces, 1) AS place
            FROM (SELECT DISTINCT comment_text, string_split(comment_text, ' ') AS pieces
                  FROM video_comments)))
WHERE stop <= 8000 AND abb <> ''
  AND abb IN (SELECT entry_text FROM word_lists WHERE list_name = 'ambiguous')"""

FIND_ABBREVIATIONS = f"""
SELECT comment_id, abb, start_index, end_index
FROM video_comments JOIN ({_OCCURRENCES}) ON cmt = comment_text"""

# Select the highest-scoring expansion for each distinct span in the "uses" CTE.
_CHOSEN = f"""spans AS (SELECT DISTINCT cmt, abb, start_index, end_index FROM uses),
seen AS (SELECT DISTINCT cmt AS doc, left(cmt, 8000) AS body FROM spans),
features AS (
    SELECT spans AS span, 'bias' AS feature_kind, '' AS feature, 1::DOUBLE AS amount FROM spans
    UNION ALL SELECT spans, 'abb', abb, 1 FROM spans
    UNION ALL SELECT spans, 'position', unnest(range(start_index, least(end_index, 8000)))::TEXT, 1
              FROM spans
    UNION ALL SELECT spans, 'term', term, weight
              FROM spans JOIN ({tfidf_weights_sql("seen")}) ON doc = cmt),
shares AS (
    SELECT span, origin, amount * weight AS share
    FROM features JOIN expansion_weights USING (feature_kind, feature)
    UNION ALL
    SELECT spans, unnest((SELECT list(DISTINCT origin) FROM expansion_weights)), 0 FROM spans),
chosen AS (
    SELECT span.*, origin AS meaning, score
    FROM (SELECT span, origin, sum(share) AS score FROM shares GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY span ORDER BY score DESC, origin) = 1)"""

PREDICT_EXPANSIONS = f"""
WITH {_VOCABULARY}, uses AS ({_OCCURRENCES}), {_CHOSEN}
SELECT comment_id, abb, start_index, meaning AS origin, score
FROM video_comments JOIN chosen ON cmt = comment_text"""

EVALUATE_EXPANSION_MODEL = f"""
WITH {_VOCABULARY}, uses AS (SELECT * FROM merged WHERE sound AND origin IS NOT NULL), {_CHOSEN}
SELECT split_name, abb, count(*) AS n_examples, count(DISTINCT origin) AS n_meanings,
       count(*) FILTER (meaning = origin) AS n_correct, avg((meaning = origin)::INT) AS accuracy
FROM uses JOIN chosen USING (cmt, abb, start_index, end_index) GROUP BY ALL"""
