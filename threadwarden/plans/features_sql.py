"""DuckDB SQL equivalents of the queries in :mod:`threadwarden.plans.features`."""

from threadwarden.plans.shared_sql import vocabulary_sql, tfidf_weights_sql, tokens

_TEXTS_CTE = f"""texts AS (
    SELECT *, {tokens("lower(free_text)")} AS words
    FROM labeled_comments WHERE free_text IS NOT NULL)"""

# Map each text to its token IDs, with null for out-of-vocabulary tokens.
_IDS_CTE = f"""{_TEXTS_CTE},
with_ids AS (
    SELECT row_id, label_id, coalesce(ids, []) AS ids
    FROM texts LEFT JOIN (
        SELECT row_id, list(token_id ORDER BY place) AS ids
        FROM (SELECT row_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
              FROM texts)
        LEFT JOIN token_vectors USING (token) GROUP BY row_id) USING (row_id))"""

LOAD_LABELED_SPLITS = """
SELECT row_id, split_name, nullif(free_text, '') AS free_text, label_id FROM labeled_comments"""

SPLIT_SIZES = """
SELECT split_name, count(*) AS n_rows,
       count(*) FILTER (label_id = 0) AS n_clean,
       count(*) FILTER (label_id = 1) AS n_offensive,
       count(*) FILTER (label_id = 2) AS n_hate,
       count(*) FILTER (label_id IS NULL OR label_id NOT IN (0, 1, 2)) AS n_other,
       count(*) FILTER (free_text IS NULL) AS n_without_text
FROM labeled_comments GROUP BY ALL"""

ENCODE_LABELS = """
WITH classes AS (
    SELECT label_id AS decoded_label,
           (row_number() OVER (ORDER BY label_id) - 1)::INT AS class_index
    FROM labeled_comments WHERE split_name = 'train' AND label_id IS NOT NULL GROUP BY label_id)
SELECT row_id, class_index, decoded_label
FROM labeled_comments LEFT JOIN classes ON label_id = decoded_label"""

TOKEN_LENGTH_HISTOGRAM = f"""
WITH {_TEXTS_CTE}
SELECT len(words)::INT AS n_tokens, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, min(row_id)))::INT AS place
FROM texts WHERE split_name = 'train' GROUP BY n_tokens QUALIFY place <= 100"""

FIT_VOCABULARY = f"""
WITH {_TEXTS_CTE}
SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS token_id, count(*) AS n_uses,
       count(DISTINCT row_id) AS n_rows
FROM (SELECT row_id, unnest(words) AS token FROM texts WHERE split_name = 'train') GROUP BY token"""

TFIDF_WEIGHTS = f"""
WITH bodies AS (
    SELECT row_id AS doc, free_text AS body, split_name
    FROM labeled_comments WHERE free_text IS NOT NULL),
train AS (SELECT * FROM bodies WHERE split_name = 'train'),
vocabulary AS ({vocabulary_sql("train")})
SELECT doc AS row_id, term, weight FROM ({tfidf_weights_sql("bodies")})"""

TEXTS_TO_PADDED_IDS = f"""
WITH {_IDS_CTE}
SELECT row_id, (repeat([0::BIGINT], 80) || known)[-80:] AS input_ids, len(known)::INT AS n_known,
       (len(ids) - len(known))::INT AS n_unknown
FROM (SELECT *, [id FOR id IN ids IF id IS NOT NULL] AS known FROM with_ids)"""

ENCODE_WITH_MASK = f"""
WITH {_IDS_CTE}
SELECT row_id, list_resize(framed, 20, 1) AS input_ids,
       [(place < len(framed))::INT FOR place IN range(20)] AS attention_mask, label_id
FROM (SELECT *, [0] || [coalesce(id, 3) FOR id IN ids[:18]] || [2] AS framed FROM with_ids)"""

EMBED_TOKENS = f"""
SELECT row_id,
       list(coalesce(embedding, repeat([0::FLOAT], (SELECT max(len(embedding)) FROM token_vectors)))
            ORDER BY place) AS vectors,
       sum(active)::INT AS n_active
FROM (SELECT row_id, unnest(input_ids) AS token_id, unnest(attention_mask) AS active,
             unnest(range(20)) AS place
      FROM ({ENCODE_WITH_MASK}))
LEFT JOIN token_vectors USING (token_id) GROUP BY row_id"""
