"""DuckDB SQL fragments shared by the reference queries."""

# Regex character class contents: Unicode White_Space, and the same plus separators U+001C-U+001F.
WHITE_SPACE = r"\t-\r\x{85}\pZ"
SPACE = rf"{WHITE_SPACE}\x1c-\x1f"

SENTIMENTS = "(VALUES ('CLEAN'), ('OFFENSIVE'), ('HATE')) AS sentiments(sentiment)"


def normalize_whitespace(text: str) -> str:
    """Return SQL that trims surrounding whitespace and collapses repeated spaces."""
    stripped = f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"
    return f"regexp_replace({stripped}, ' +', ' ', 'g')"


def tokens(text: str) -> str:
    """Return SQL that tokenizes text on whitespace."""
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def terms(text: str) -> str:
    """Return SQL that extracts lowercase TF-IDF terms from text."""
    return rf"regexp_extract_all(lower({text}), '[\pL\pN_]{{2,}}')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def event_time(text: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, or null if invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    iso_pattern = (
        rf"\d{{4}}-\d\d-\d\dT{time_pattern}(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    )
    timestamp = rf"try_cast(regexp_replace({text}, '\.\d+', '') AS TIMESTAMPTZ)"
    is_valid = f"regexp_full_match({text}, '{iso_pattern}') AND NOT starts_with({text}, '0000')"
    return f"CASE WHEN {is_valid} THEN {to_utc(timestamp)} END"


def json_object(text: str) -> str:
    """Return SQL that casts text to JSON if it is a single valid object, otherwise null."""
    is_object = rf"json_valid({text}) AND regexp_matches({text}, '^\s*\{{')"
    return f"CASE WHEN {is_object} THEN {text}::JSON END"


def json_integer(field: str, data_type: str = "BIGINT") -> str:
    """Return SQL that extracts a JSON integer if it fits ``data_type``, otherwise null."""
    return f"CASE WHEN json_type({field}) LIKE '%BIGINT' THEN try_cast({field} AS {data_type}) END"


def json_string(field: str) -> str:
    """Return SQL that extracts a JSON string, or null for any other type."""
    return f"CASE WHEN json_type({field}) = 'VARCHAR' THEN ({field}) ->> '$' END"


def vocabulary_sql(documents: str) -> str:
    """Return SQL for the 1,200 most frequent terms, given unique ``doc`` and non-null ``body``."""
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, n_uses, n_docs,
           ln((1 + (SELECT count(*) FROM {documents})) / (1 + n_docs)) + 1 AS idf
    FROM (SELECT term, count(*) AS n_uses, count(DISTINCT doc) AS n_docs
          FROM (SELECT doc, unnest({terms("body")}) AS term FROM {documents})
          GROUP BY term ORDER BY n_uses DESC, term LIMIT 1200)"""


def tfidf_weights_sql(documents: str) -> str:
    """Return SQL for the L2-normalized TF-IDF ``weight`` per ``doc`` and ``vocabulary`` term."""
    return f"""
    SELECT doc, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc)) AS weight
    FROM (SELECT doc, term, term_index, count(*) * any_value(idf) AS raw
          FROM (SELECT doc, unnest({terms("body")}) AS term FROM {documents})
          JOIN vocabulary USING (term) GROUP BY doc, term, term_index)"""


_LABEL_NAME = """CASE WHEN label = 0 THEN 'CLEAN' WHEN label = 1 THEN 'OFFENSIVE'
                WHEN label IS NOT NULL THEN 'HATE' END"""

SCORED_CTE = f"""scored AS (
    SELECT msg_offset, j IS NOT NULL AS readable, j ->> 'author' AS user_name,
           j ->> 'datetime' AS time_text, {event_time("(j ->> 'datetime')")} AS event_time,
           j ->> 'raw_comment' AS raw_comment, j ->> 'clean_comment' AS clean_comment,
           {json_integer("j -> 'label'", "INT")} AS label, {_LABEL_NAME} AS sentiment
    FROM (SELECT *, {json_object("payload")} AS j FROM scored_messages))"""

MIXED_CTE = f"""mixed AS (
    SELECT *, len(json_keys(j))::INT AS n_keys,
           left({json_string("j -> 'timestamp'")}, 19) AS shown_time
    FROM (SELECT *, {json_object("payload")} AS j FROM monitor_messages)),
details AS (
    SELECT *, {json_integer("j -> 'label'")} AS label, {_LABEL_NAME} AS sentiment
    FROM mixed WHERE n_keys > 3),
counts AS (
    SELECT msg_offset, if(name IN ('CLEAN', 'OFFENSIVE'), name, 'HATE') AS sentiment, n
    FROM (SELECT msg_offset, {json_string("j -> 'sentiment'")} AS name,
                 {json_integer("j -> 'count'")} AS n
          FROM mixed WHERE n_keys = 2)
    WHERE name IS NOT NULL AND n IS NOT NULL)"""
