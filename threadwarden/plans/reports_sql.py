"""DuckDB SQL equivalents of the queries in :mod:`threadwarden.plans.reports`."""

from threadwarden.plans.shared_sql import MIXED_CTE, SCORED_CTE, SENTIMENTS, to_utc

DECODE_SCORED_MESSAGES = f"WITH {SCORED_CTE} SELECT * EXCLUDE (time_text) FROM scored"

LABEL_COUNTS = f"""
WITH {SCORED_CTE}
SELECT label, sentiment, count(*) AS n FROM scored WHERE label IS NOT NULL GROUP BY ALL"""

LABEL_SHARES = f"""
WITH {SCORED_CTE}
SELECT sentiment, count(label) AS n,
       count(label) / greatest((SELECT count(label) FROM scored), 1) AS count_share,
       (SELECT count(*) FROM scored WHERE readable) AS total_comments
FROM {SENTIMENTS} LEFT JOIN scored USING (sentiment) GROUP BY sentiment"""

TOP_OFFENDERS = f"""
WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, user_name NULLS LAST) AS place, user_name,
       count(*) AS n_flagged, count(*) FILTER (label = 1) AS n_offensive,
       count(*) FILTER (label <> 1) AS n_hate
FROM scored WHERE label <> 0 GROUP BY user_name"""

FLAGGED_COMMENTS = f"""
WITH {SCORED_CTE}
SELECT msg_offset, user_name, clean_comment, sentiment FROM scored WHERE label <> 0"""

ROUTE_MESSAGES = f"""
WITH {MIXED_CTE}
SELECT msg_offset, n_keys,
       CASE WHEN j IS NULL THEN 'unreadable' WHEN n_keys > 3 THEN 'detail'
            WHEN n_keys = 2 THEN 'count' ELSE 'ignored' END AS kind_by_count,
       CASE WHEN j IS NULL THEN 'unreadable'
            WHEN list_has_all(json_keys(j), ['sentiment', 'count']) THEN 'count'
            WHEN list_contains(json_keys(j), 'most_hate_speech') THEN 'offender'
            WHEN list_has_any(json_keys(j),
                              ['user', 'timestamp', 'raw_comment', 'clean_comment', 'label'])
            THEN 'detail' ELSE 'ignored' END AS kind_by_name
FROM mixed"""

COMMENT_FEED = f"""
WITH {MIXED_CTE}
SELECT msg_offset, row_number() OVER (ORDER BY msg_offset DESC) AS place, j ->> 'user' AS user_name,
       shown_time, j ->> 'raw_comment' AS raw_comment, sentiment
FROM details"""

LATEST_COUNTS = f"""
WITH {MIXED_CTE}
SELECT sentiment, arg_max(n, msg_offset) AS latest_count, max(msg_offset) AS last_offset,
       max(n) AS peak_count, count(*) AS n_updates, count(*) FILTER (n < before) AS n_drops
FROM (SELECT *, lag(n) OVER (PARTITION BY sentiment ORDER BY msg_offset) AS before FROM counts)
GROUP BY ALL"""

ARRIVAL_THROUGHPUT = f"""
WITH {MIXED_CTE}
SELECT minute_start, count(*) AS n_details,
       (sum(count(*)) OVER (ORDER BY minute_start))::BIGINT AS n_so_far, max(gap) AS longest_gap_us
FROM (SELECT date_trunc('minute', {to_utc("arrived_at")}) AS minute_start,
             epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (ORDER BY arrived_at) AS gap
      FROM details)
GROUP BY minute_start"""
