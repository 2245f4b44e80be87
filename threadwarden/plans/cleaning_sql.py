"""DuckDB SQL equivalents of the queries in :mod:`threadwarden.plans.cleaning`."""

from threadwarden.plans.shared_sql import WHITE_SPACE, normalize_whitespace, tokens

_VALID_RULE_PREDICATE = "coalesce(rule_key <> '' AND rule_value IS NOT NULL, false)"


def _clean_text_query(text_expr: str) -> str:
    return f"SELECT comment_id, {text_expr} AS clean_text FROM video_comments"


def _replace_with_space(pattern: str) -> str:
    return normalize_whitespace(f"regexp_replace(comment_text, '{pattern}', ' ', 'g')")


def _ordered_replace_query(dict_name: str) -> str:
    replace_expr = """list_reduce(list_prepend([comment_text], (SELECT rules FROM dictionary)),
        lambda text, rule: [replace(text[1], rule[1], ' ' || rule[2] || ' ')])[1]"""
    return f"""
WITH dictionary AS (
    SELECT list([rule_key, rule_value] ORDER BY rule_order) AS rules
    FROM rewrite_rules WHERE dict_name = '{dict_name}' AND {_VALID_RULE_PREDICATE})
{_clean_text_query(normalize_whitespace(replace_expr))}"""


NORMALIZE_TEXT = _clean_text_query(normalize_whitespace("lower(comment_text)"))

TEXT_FLAGS = rf"""
SELECT comment_id,
       CASE WHEN comment_text IS NOT NULL THEN
           len(list_filter(list_zip(chars, chars[2:]), lambda pair: pair[1] = pair[2])) > 0
       END AS has_repeat,
       contains(comment_text, ' ') AS has_space,
       regexp_matches(comment_text, '\PL') AS has_non_letter
FROM (SELECT *, regexp_extract_all({normalize_whitespace("comment_text")}, '(?s).') AS chars
      FROM video_comments)"""

STRIP_URLS = _clean_text_query(
    _replace_with_space(rf"(https?://|www\.)[^{WHITE_SPACE}]+")
)

STRIP_EMAILS = f"""
SELECT comment_id,
       {_replace_with_space(f"[^@{WHITE_SPACE}]+@[^@{WHITE_SPACE}]+[.][^@{WHITE_SPACE}]+")} AS clean_text,
       {_replace_with_space("[^@]+@[^@]+[.][^@]+")} AS compat_text
FROM video_comments"""

STRIP_TAGS = _clean_text_query(_replace_with_space(f"(@|#|://)[^{WHITE_SPACE}]+"))

DROP_DIGIT_TOKENS = _clean_text_query(
    rf"""array_to_string(
    [token FOR token IN {tokens("comment_text")} IF NOT regexp_matches(token, '\p{{Nd}}')], ' ')"""
)

STRIP_SENTENCE_PUNCT = _clean_text_query(_replace_with_space("[.,?!]"))

STRIP_EMOJI = _clean_text_query(
    _replace_with_space(
        r"[\x{1F000}-\x{1FAFF}\x{2300}-\x{23FF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}"
        r"\x{E0020}-\x{E007F}\x{200D}\x{20E3}\x{FE0E}\x{FE0F}]"
    )
)

STRIP_SYMBOLS = _clean_text_query(_replace_with_space(r"[!-&(-/:-@\[-`{-~\p{Nd}“”´]"))

EMOTICON_TO_EMOJI = _ordered_replace_query("emoticon")

EMOJI_TO_WORD = _ordered_replace_query("emoji_word")

_FINAL_VALUES_CTE = f"""slang AS (SELECT * FROM rewrite_rules WHERE dict_name = 'token' AND {_VALID_RULE_PREDICATE}),
final_values AS (
    SELECT rule_key, list_reduce(list_prepend([rule_key], rules),
               lambda word, rule: if(word[1] = rule[1], [rule[2]], word))[1] AS final_value
    FROM (SELECT rule_key,
                 (SELECT list([rule_key, rule_value] ORDER BY rule_order) FROM slang) AS rules
          FROM slang GROUP BY rule_key))"""

EXPAND_TOKENS = f"""
WITH {_FINAL_VALUES_CTE},
words AS (
    SELECT comment_text, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (SELECT DISTINCT comment_text, {tokens("comment_text")} AS pieces FROM video_comments)),
expanded AS (
    SELECT comment_text, string_agg(coalesce(final_value, token), ' ' ORDER BY place) AS text
    FROM words LEFT JOIN final_values ON token = rule_key GROUP BY comment_text)
SELECT comment_id,
       CASE WHEN comment_text IS NOT NULL THEN coalesce({normalize_whitespace("text")}, '') END AS clean_text
FROM video_comments LEFT JOIN expanded USING (comment_text)"""

TOKEN_REWRITE_USAGE = f"""
WITH {_FINAL_VALUES_CTE},
words AS (SELECT comment_id, unnest({tokens("lower(comment_text)")}) AS token FROM video_comments)
SELECT rule_key, final_value, count(token) AS n_uses, count(DISTINCT comment_id) AS n_comments
FROM final_values LEFT JOIN words ON token = rule_key GROUP BY ALL"""

LOAD_DICTIONARIES = f"""
WITH {_FINAL_VALUES_CTE}
SELECT rule_order, dict_name, true AS usable,
       (row_number() OVER (PARTITION BY dict_name ORDER BY rule_order))::INT AS rule_no,
       rule_key, rule_value, if(dict_name = 'token', final_value, NULL) AS final_value
FROM rewrite_rules LEFT JOIN final_values USING (rule_key) WHERE {_VALID_RULE_PREDICATE}
UNION ALL BY NAME
SELECT rule_order, dict_name, false AS usable FROM rewrite_rules WHERE NOT {_VALID_RULE_PREDICATE}"""
