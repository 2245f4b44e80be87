"""DuckDB SQL equivalents of the queries in :mod:`threadwarden.plans.ingestion`."""

from threadwarden.plans.shared_sql import event_time, json_object, json_string, to_utc

_PAGES_CTE = f"""parsed AS (
    SELECT *, {json_string("j -> 'nextPageToken'")} AS next_token,
           if(json_type(j -> 'items') = 'ARRAY', json_extract(j, '$.items[*]'), []) AS items
    FROM (SELECT *, {json_object("body")} AS j FROM comment_pages))"""

VALIDATE_COMMENT_PAGES = f"""
WITH {_PAGES_CTE},
checked AS (
    SELECT *, CASE WHEN j IS NULL THEN 'unreadable' WHEN (j ->> 'error') IS NOT NULL THEN 'error'
                   WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status,
           [json_extract(item, '$.snippet.topLevelComment.snippet')
            FOR item IN if(status = 'ok', items, [])] AS found
    FROM parsed)
SELECT page_id, status, next_token, len(found)::INT AS n_items,
       len([c FOR c IN found IF json_type(c) = 'OBJECT'])::INT AS n_comments,
       len([c FOR c IN found IF (c ->> '$.textDisplay') IS NOT NULL])::INT AS n_texts
FROM checked"""

FLATTEN_COMMENTS = f"""
WITH {_PAGES_CTE}
SELECT page_id, item_index, c ->> 'updatedAt' AS updated_at, c ->> 'authorDisplayName' AS author,
       c ->> 'authorChannelUrl' AS author_url, c ->> 'textDisplay' AS comment_text
FROM (SELECT page_id, (generate_subscripts(items, 1) - 1)::INT AS item_index,
             json_extract(unnest(items), '$.snippet.topLevelComment.snippet') AS c
      FROM parsed)
WHERE json_type(c) = 'OBJECT'"""

FOLLOW_PAGE_CHAINS = f"""
WITH RECURSIVE {_PAGES_CTE},
links AS (
    SELECT a.page_id AS before, b.page_id AS after
    FROM parsed a JOIN parsed b
      ON b.page_token = a.next_token AND a.video_url IS NOT DISTINCT FROM b.video_url),
reached(page_id, page_no) AS (
    SELECT page_id, 1 FROM parsed WHERE page_token IS NULL
    UNION
    SELECT after, page_no + 1 FROM reached JOIN links ON before = page_id
    WHERE page_no < (SELECT count(*) FROM comment_pages))
SELECT page_id, page_no,
       next_token IS NOT NULL AND page_id NOT IN (SELECT before FROM links) AS next_missing
FROM parsed
LEFT JOIN (SELECT page_id, min(page_no) AS page_no FROM reached GROUP BY ALL) USING (page_id)"""

UPSERT_COMMENT_STORE = f"""
SELECT comment_id, video_id, author, author_url, updated_time, comment_text,
       {to_utc("min(fetched_at) OVER same")} AS first_seen,
       {to_utc("max(fetched_at) OVER same")} AS last_seen
FROM (SELECT *, {event_time("updated_at")} AS updated_time FROM video_comments)
WINDOW same AS (PARTITION BY comment_id)
QUALIFY row_number() OVER (
    PARTITION BY comment_id
    ORDER BY updated_time DESC NULLS LAST, fetched_at DESC, comment_text DESC NULLS LAST,
             video_id DESC NULLS LAST, author DESC NULLS LAST, author_url DESC NULLS LAST) = 1"""

RECENT_COMMENTS = f"""
SELECT video_id,
       (row_number() OVER (PARTITION BY video_id
                           ORDER BY updated_time DESC NULLS LAST, comment_id))::INT AS recency,
       comment_id, updated_time, author, author_url, comment_text
FROM ({UPSERT_COMMENT_STORE})
WHERE video_id IS NOT NULL QUALIFY recency <= 20"""
