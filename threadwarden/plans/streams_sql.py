"""DuckDB reference queries for :mod:`threadwarden.plans.streams`."""

from threadwarden.plans.reports_sql import TOP_OFFENDERS
from threadwarden.plans.shared_sql import MIXED_CTE, SCORED_CTE, SENTIMENTS

STREAM_LABEL_COUNTS = f"""
WITH {SCORED_CTE}
SELECT sentiment, count(*) AS n FROM scored WHERE label IS NOT NULL GROUP BY ALL"""

STREAM_TOP_OFFENDERS = f"""
SELECT place, user_name, n_flagged AS most_hate_speech FROM ({TOP_OFFENDERS})"""

MONITOR_SCORED_STREAM = f"""
WITH {SCORED_CTE}
SELECT 'detail' AS kind, msg_offset::TEXT AS msg_key, user_name, event_time, raw_comment,
       clean_comment, label
FROM scored
UNION ALL BY NAME
SELECT 'count' AS kind, sentiment AS msg_key, n FROM ({STREAM_LABEL_COUNTS})"""

STREAM_HOURLY_LABEL_COUNTS = f"""
WITH {SCORED_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, sentiment, count(*) AS n
FROM scored WHERE label IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

STREAM_COUNTS_WITHOUT_REPLAYS = f"""
WITH {SCORED_CTE}
SELECT sentiment, count(*) AS n_comments, sum(n - 1)::BIGINT AS n_replays
FROM (SELECT sentiment, user_name, time_text, raw_comment, label, count(*) AS n
      FROM scored WHERE label IS NOT NULL GROUP BY ALL)
GROUP BY sentiment"""

STREAM_DASHBOARD = f"""
WITH {MIXED_CTE}
SELECT sentiment, coalesce(latest, 0) AS latest_count,
       coalesce(latest / nullif(sum(latest) OVER (), 0), 0) AS count_share,
       coalesce(n, 0) AS n_details, (SELECT count(*) FROM details) AS total_comments
FROM {SENTIMENTS}
LEFT JOIN (SELECT sentiment, arg_max(n, msg_offset) AS latest FROM counts GROUP BY ALL)
    USING (sentiment)
LEFT JOIN (SELECT sentiment, count(*) AS n FROM details GROUP BY ALL) USING (sentiment)"""

RELAY_WITH_ARRIVAL_LOG = f"""
WITH {MIXED_CTE}
SELECT msg_offset, n_keys, shown_time,
       CASE WHEN n_keys > 3 THEN epoch_us(arrived_at) / 1e6 END AS arrival_seconds
FROM mixed WHERE j IS NOT NULL"""
