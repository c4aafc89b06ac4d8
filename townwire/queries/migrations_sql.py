"""DuckDB SQL equivalents of the queries in ``migrations`` that can be expressed in SQL."""

from townwire.queries.common_sql import (
    ARRIVAL_ORDER,
    LANDING_CTES,
    extract_json_count,
    qualify_first_row,
    parse_timestamp,
)

IMPORT_POST_TABLES = f"""
WITH candidates AS (
    SELECT 0 AS origin, line_no AS stored_no, 'youtube' AS source, video_id AS platform_id,
           municipality, title, channel AS author, description AS text, likes,
           published_date AS created_at, NULL AS comments
    FROM stored_videos
    UNION ALL
    SELECT 1, record_no, dataset, platform_id, municipality, title, author, text,
           coalesce(metrics.likes, metrics.upvotes), created_at, comments
    FROM post_archive),
posts AS (
    FROM candidates WHERE platform_id <> ''
    {qualify_first_row("source, platform_id", "origin, stored_no")}),
listed AS (
    SELECT source, platform_id, municipality, place, c.comment_id, c.parent_id, c.author, c.text,
           c.likes, c.created_at
    FROM (SELECT source, platform_id, municipality, unnest(comments) AS c,
                 generate_subscripts(comments, 1) AS place FROM posts)
    UNION ALL
    SELECT source, platform_id, municipality, line_no, comment_id, parent_id, c.author,
           comment_text, c.likes, published_date
    FROM posts JOIN stored_comments c ON origin = 0 AND video_id = platform_id),
kept AS (
    FROM listed
    QUALIFY coalesce(comment_id, '') = ''
         OR place = min(place) OVER (PARTITION BY source, platform_id, comment_id)),
together AS (
    SELECT source, platform_id, 0 AS comment_no, municipality, NULL AS comment_id,
           NULL AS parent_id, title, author, text, likes, created_at
    FROM posts
    UNION ALL
    SELECT source, platform_id, row_number() OVER (PARTITION BY source, platform_id ORDER BY place),
           municipality, nullif(comment_id, ''), nullif(parent_id, ''), NULL, author, text, likes,
           created_at
    FROM kept)
SELECT * EXCLUDE (created_at), {parse_timestamp("created_at")} AS created_ts FROM together"""

EXPORT_CLEAN_REDDIT_ARCHIVE = f"""
WITH clean AS (
    SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY record_no) - 1 AS pos
    FROM (FROM post_archive WHERE dataset = 'reddit'
          {qualify_first_row("municipality, title, author, url", "record_no")}))
SELECT municipality, pos, 0::BIGINT AS comment_no,
       'source,platform_id,title,author,text,created_at,url,metrics,comments' AS field_names,
       platform_id, title, author, url, text, created_at, metrics.upvotes,
       metrics.comments AS comment_count
FROM clean
UNION ALL BY NAME
SELECT municipality, pos, comment_no, 'comment_author,comment_text,comment_upvotes' AS field_names,
       c.author, c.text, c.likes AS upvotes
FROM (SELECT *, unnest(comments) AS c, generate_subscripts(comments, 1) AS comment_no FROM clean)"""

# Defines the ``objects`` CTE: posts and comments from the Instagram and Threads snapshots.
SNAPSHOT_CTES = f"""{LANDING_CTES},
posts AS (
    SELECT *, source = 'threads' AS is_thread,
           row_number() OVER (PARTITION BY source, municipality, run_id ORDER BY {ARRIVAL_ORDER}) post_no
    FROM items WHERE source || ' ' || kind IN ('instagram media', 'threads posts')
    QUALIFY run_id = max(run_id) OVER (PARTITION BY source, municipality)),
children AS (
    SELECT *, row_number() OVER (PARTITION BY source, municipality, run_id, parent_key
                                 ORDER BY {ARRIVAL_ORDER}) AS comment_no
    FROM items WHERE source || ' ' || kind IN ('instagram comments', 'threads replies')),
objects AS (
    SELECT municipality, source, is_thread, post_no, 0::BIGINT AS comment_no, id,
           if(is_thread, item ->> 'username', NULL) AS author,
           coalesce(item ->> if(is_thread, 'text', 'caption'), '') AS text,
           item ->> 'timestamp' AS created_at, item ->> 'permalink' AS url,
           item ->> 'media_type' AS media_type,
           if(is_thread, NULL, item ->> 'media_url') AS media_url,
           {extract_json_count("like_count")} AS likes,
           if(is_thread, {extract_json_count("reply_count")}, {extract_json_count("comments_count")}) AS comment_count,
           if(is_thread, {extract_json_count("repost_count")}, NULL) AS reposts,
           if(is_thread, {extract_json_count("quote_count")}, NULL) AS quotes
    FROM posts
    UNION ALL BY NAME
    SELECT municipality, source, is_thread, post_no, comment_no, c.id,
           c.item ->> 'username' AS author, c.item ->> 'text' AS text,
           c.item ->> 'timestamp' AS created_at, if(is_thread, c.item ->> 'permalink', NULL) AS url,
           {extract_json_count("like_count", "c.item")} AS likes
    FROM posts p JOIN children c USING (source, municipality, run_id) WHERE c.parent_key = p.id)"""


def _format_metrics(**columns: str) -> str:
    pairs = (
        f"'{key}=' || coalesce({column}::TEXT, 'null')"
        for key, column in columns.items()
    )
    return f"concat_ws(',', {', '.join(pairs)})"


EXPORT_ACCOUNT_SNAPSHOTS = f"""
WITH {SNAPSHOT_CTES}
SELECT municipality, source, post_no - 1 AS pos, comment_no,
       CASE WHEN comment_no > 0 AND is_thread THEN 'reply_id,author,text,created_at,url,likes'
            WHEN comment_no > 0 THEN 'comment_id,author,text,created_at,likes'
            WHEN is_thread
            THEN 'source,platform_id,author,url,text,created_at,media_type,metrics,replies'
            ELSE 'source,platform_id,url,text,created_at,media_type,media_url,metrics,comments'
       END AS field_names,
       CASE WHEN comment_no > 0 THEN NULL
            WHEN is_thread
            THEN {_format_metrics(likes="likes", replies="comment_count")}
                 || ',' || {_format_metrics(reposts="reposts", quotes="quotes")}
            ELSE {_format_metrics(likes="likes", comments="comment_count")} END AS metrics,
       id, author, text, created_at, url, media_type, media_url,
       if(comment_no > 0, likes, NULL) AS comment_likes
FROM objects"""

_CSV_TEXT_COLUMNS = (
    "id video_id parent_id title author text created_at url link parish".split()
)

EXPORT_COLLECTOR_TABLES = f"""
WITH lines AS (
    SELECT municipality, 'youtube_videos.csv' AS name, line_no, video_id, title, channel AS author,
           description AS text, published_date AS created_at, video_url AS url, likes, views
    FROM stored_videos
    UNION ALL BY NAME
    SELECT municipality, 'youtube_comments.csv' AS name, line_no, comment_id AS id, video_id,
           parent_id, author, comment_text AS text, published_date AS created_at, likes
    FROM stored_comments JOIN (SELECT DISTINCT municipality, video_id FROM stored_videos)
    USING (video_id) WHERE video_id <> ''
    UNION ALL BY NAME
    SELECT municipality, 'news_posts.csv' AS name, record_no AS line_no, platform_id AS id, title,
           text, created_at, url, link
    FROM post_archive WHERE dataset = 'news'
    UNION ALL BY NAME
    SELECT DISTINCT municipality, 'streets.csv' AS name, street AS text,
                    coalesce(parish, '') AS parish
    FROM stored_streets),
entries AS (
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _CSV_TEXT_COLUMNS)})
    FROM lines
    UNION ALL BY NAME
    SELECT DISTINCT municipality, 'bluesky_ids_vistos.json' AS name, seen_id AS id
    FROM ingest_state WHERE source = 'bluesky' AND seen_id IS NOT NULL
    UNION ALL BY NAME
    SELECT municipality, 'last_run_reddit.json' AS name, max(mark) AS mark
    FROM ingest_state WHERE source = 'reddit' AND mark IS NOT NULL GROUP BY municipality)
SELECT municipality, name,
       row_number() OVER (PARTITION BY municipality, name
                          ORDER BY line_no, parish NULLS FIRST, text NULLS FIRST, id) - 1 AS pos,
       id, video_id, parent_id, title, author, text, created_at, url, link, likes, views, parish,
       mark
FROM entries"""
