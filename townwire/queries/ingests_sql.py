"""DuckDB SQL equivalents of the queries in ``ingests``."""

from townwire.queries.common_sql import (
    ARRIVAL_ORDER,
    LANDING_CTES,
    cleaned,
    extract_json_count,
    format_epoch,
    qualify_first_row,
    build_landing_ctes,
    parse_timestamp,
    extract_publisher,
)
from townwire.queries.news_sql import ARTICLE_CTES
from townwire.queries.reddit_sql import WATERMARK_CTES, TREE_CTES
from townwire.queries.videos_sql import ADMIT_VIDEOS_TO_CAP, REFRESH_STORED_VIDEOS


def _child_join_condition(parent: str, child: str) -> str:
    conditions = (
        f"{child}.{key} = {parent}.{key}"
        for key in ("run_id", "municipality", "source")
    )
    return f"{' AND '.join(conditions)} AND {child}.parent_key = {parent}.id"


def _snapshot_ctes(source: str, kind: str) -> str:
    """Build the CTEs ``posts`` (latest run per municipality) and ``children`` (other kinds)."""
    return f"""
    posts AS (
        SELECT *, row_number() OVER (PARTITION BY municipality, run_id
                                     ORDER BY {ARRIVAL_ORDER}) AS post_no
        FROM items WHERE source = '{source}' AND kind = '{kind}'
        QUALIFY run_id = max(run_id) OVER (PARTITION BY municipality)),
    children AS (
        SELECT *, row_number() OVER (PARTITION BY run_id, municipality, parent_key
                                     ORDER BY {ARRIVAL_ORDER}) AS n
        FROM items WHERE source = '{source}' AND kind <> '{kind}')"""


_NEW_BLUESKY = f"""
added AS (
    SELECT * FROM sightings s
    WHERE source = 'bluesky'
      AND EXISTS (FROM accepted t WHERE t.kind = 'thread' AND {_child_join_condition("s", "t")})
      AND NOT EXISTS (FROM ingest_state i WHERE i.source = 'bluesky' AND seen_id = id)
    {qualify_first_row("id", ARRIVAL_ORDER)})"""

BLUESKY_POSTS = f"""
WITH {LANDING_CTES}, {_NEW_BLUESKY}
SELECT s.id AS platform_id, s.run_id,
       count(t.pos) OVER (PARTITION BY s.id ORDER BY t.fetch_id, t.pos) AS comment_no,
       t.item ->> '$.post.author.handle' AS comment_author,
       t.item ->> '$.post.record.text' AS comment_text,
       {extract_json_count("post.like_count", "t.item")} AS comment_likes
FROM added s
LEFT JOIN (FROM items WHERE kind = 'thread' AND json_type(item, '$.post') = 'OBJECT') t
ON {_child_join_condition("s", "t")}"""

INGEST_BLUESKY = f"""
WITH {LANDING_CTES}, {_NEW_BLUESKY}
SELECT id AS platform_id, run_id, author, text, created_at, likes, comment_count AS replies,
       (SELECT count(*) FROM items t
        WHERE t.kind = 'thread' AND {_child_join_condition("s", "t")}
          AND json_type(t.item, '$.post') = 'OBJECT') AS n_comments
FROM added s
UNION ALL
SELECT platform_id, NULL, author, text, created_at, metrics.likes, metrics.replies,
       coalesce(len(comments), 0)
FROM post_archive
WHERE dataset = 'bluesky' AND platform_id <> '' AND platform_id NOT IN (SELECT id FROM added)
{qualify_first_row("platform_id", "record_no")}"""

INGEST_NEWS = f"""
WITH {LANDING_CTES}, {ARTICLE_CTES},
kept AS (SELECT * FROM post_archive WHERE dataset = 'news' {qualify_first_row("link", "record_no")}),
added AS (
    SELECT id AS link, title, created_at FROM sightings
    WHERE source = 'news' AND title IS NOT NULL AND created_at IS NOT NULL
      AND NOT EXISTS (FROM kept WHERE kept.link = id)
    {qualify_first_row("id", ARRIVAL_ORDER)}),
merged AS (
    SELECT link, title, source_name, url, created_at, text, false AS is_new FROM kept
    UNION ALL
    SELECT link, title, {extract_publisher("title")}, url, created_at, coalesce(text, ''), true
    FROM added LEFT JOIN urls USING (link) LEFT JOIN bodies USING (url))
SELECT row_number() OVER (ORDER BY {parse_timestamp("created_at")} DESC NULLS LAST, link NULLS LAST)
       AS sort_no, *
FROM merged"""

NEWS_POSTS = f"SELECT * EXCLUDE (sort_no, is_new) FROM ({INGEST_NEWS}) WHERE is_new"

_REDDIT_HISTORY = f"""
WITH RECURSIVE {LANDING_CTES}, {TREE_CTES}, {WATERMARK_CTES},
history AS (
    SELECT title, coalesce(author, 'Deleted') AS author, item ->> 'url' AS url, id AS platform_id,
           run_id, {cleaned("text")} AS text, {format_epoch("created_utc")} AS created_at,
           likes AS upvotes,
           (SELECT count(*) FROM placed p
            WHERE p.run_id = m.run_id AND p.municipality = m.municipality AND post_id = id)
           AS n_comments,
           [fetch_id, pos] AS place
    FROM marked m WHERE passes
    UNION ALL
    SELECT title, author, url, platform_id, NULL, text, created_at, metrics.upvotes,
           coalesce(len(comments), 0), [record_no]
    FROM post_archive WHERE dataset = 'reddit')"""

REDDIT_RAW_HISTORY = f"{_REDDIT_HISTORY} SELECT * EXCLUDE (place) FROM history"

INGEST_REDDIT = f"""{REDDIT_RAW_HISTORY}
{qualify_first_row("title, author, url", "run_id DESC NULLS LAST, place")}"""

REDDIT_POSTS = f"""
WITH RECURSIVE {LANDING_CTES}, {TREE_CTES}, {WATERMARK_CTES},
winners AS (
    FROM marked WHERE passes
    {qualify_first_row("title, coalesce(author, 'Deleted'), item ->> 'url'", "-run_id, fetch_id, pos")})
SELECT fetch_id, pos, id AS platform_id,
       count(depth) OVER (PARTITION BY fetch_id, pos ORDER BY depth, path) AS comment_no,
       p.author AS comment_author, if(depth > 0, {cleaned("body")}, NULL) AS comment_text,
       upvotes AS comment_likes
FROM winners w LEFT JOIN placed p
ON p.run_id = w.run_id AND p.municipality = w.municipality AND post_id = id"""

_VIDEO_CANDIDATES = """
video_candidates AS (
    SELECT * FROM sightings s
    SEMI JOIN (FROM items WHERE kind = 'search') USING (source, run_id, municipality, id)
    WHERE source = 'youtube' AND NOT EXISTS (FROM stored_videos WHERE video_id = s.id))"""

_INGESTED_VIDEOS = f"""
tops AS (
    SELECT t.*, v.id AS video_id
    FROM new_videos v JOIN items t ON t.kind = 'comment_threads' AND {_child_join_condition("v", "t")}
    WHERE v.comment_count > 0),
brought AS (
    FROM tops
    UNION ALL
    SELECT r.*, video_id FROM tops t JOIN items r ON r.kind = 'replies' AND {_child_join_condition("t", "r")}
    WHERE {extract_json_count("snippet.totalReplyCount", "t.item")} > 0),
added AS (
    FROM brought WHERE id <> '' AND NOT EXISTS (FROM stored_comments WHERE comment_id = id)
    {qualify_first_row("id", ARRIVAL_ORDER)}),
sighted AS (
    SELECT 'added' AS outcome, * FROM new_videos
    UNION ALL
    SELECT 'over_cap', * FROM video_candidates ANTI JOIN new_videos USING (id)
    {qualify_first_row("id", ARRIVAL_ORDER)}),
videos AS (
    SELECT id AS video_id, outcome AS status, municipality, title, author AS channel,
           created_at AS published_date, coalesce({extract_json_count("statistics.viewCount")}, 0) AS views,
           coalesce(likes, 0) AS likes, coalesce(comment_count, 0) AS comments_count
    FROM sighted
    UNION ALL
    SELECT video_id, 'stored', municipality, title, channel, published_date, views, likes,
           comments_count
    FROM stored_videos WHERE video_id <> '' {qualify_first_row("video_id", "line_no")}),
ingested AS (
    SELECT *, n_added + (SELECT count(*) FROM stored_comments c WHERE c.video_id = v.video_id)
              AS n_comments
    FROM (SELECT *, (SELECT count(*) FROM added WHERE added.video_id = videos.video_id) AS n_added
          FROM videos) v)"""

INGEST_YOUTUBE = f"""
WITH {LANDING_CTES}, {_VIDEO_CANDIDATES},
new_videos AS (FROM video_candidates {qualify_first_row("id", ARRIVAL_ORDER)}), {_INGESTED_VIDEOS}
SELECT video_id, status = 'added' AS is_new, * EXCLUDE (video_id, status, municipality)
FROM ingested"""

INGEST_YOUTUBE_CAPPED = f"""
WITH admitted AS (SELECT municipality, video_id AS id FROM ({ADMIT_VIDEOS_TO_CAP})),
{LANDING_CTES}, {_VIDEO_CANDIDATES},
new_videos AS (
    FROM video_candidates SEMI JOIN admitted USING (municipality, id) {qualify_first_row("id", ARRIVAL_ORDER)}),
{_INGESTED_VIDEOS}
FROM ingested"""

REFRESH_YOUTUBE_ARCHIVE = f"""
SELECT r.* EXCLUDE (action, run_id),
       coalesce(n_added, 0) + (SELECT count(*) FROM stored_comments c WHERE c.video_id = r.video_id)
       AS n_comments
FROM ({REFRESH_STORED_VIDEOS}) r LEFT JOIN ({INGEST_YOUTUBE}) i ON i.video_id = r.video_id"""

_COMMENT_COUNTS = {
    "bluesky": INGEST_BLUESKY,
    "news": f"SELECT 0 AS n_comments FROM ({INGEST_NEWS})",
    "reddit": INGEST_REDDIT,
    "youtube": INGEST_YOUTUBE,
}

AUDIT_AFTER_INGEST = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, count(*) AS n_posts,
           coalesce(sum(n_comments), 0)::BIGINT AS n_comments, 0 AS n_faults
    FROM ({posts_query})""" for source, posts_query in _COMMENT_COUNTS.items())

INGEST_FACEBOOK = f"""
WITH {LANDING_CTES}, {_snapshot_ctes("facebook", "posts")},
embedded AS (
    SELECT fetch_id, pos, unnest(list) AS c, generate_subscripts(list, 1) AS n
    FROM (SELECT *, item -> '$.comments.data[*]' AS list FROM posts))
SELECT municipality, post_no, coalesce(n, 0) AS comment_no, run_id, id AS post_id,
       item ->> 'created_time' AS post_date, coalesce(item ->> 'message', '') AS post_text,
       if(n IS NULL, '', c ->> 'id') AS comment_id, c ->> '$.from.name' AS comment_author,
       if(n IS NULL, '', c ->> 'message') AS comment_text
FROM posts LEFT JOIN embedded USING (fetch_id, pos)"""

INGEST_INSTAGRAM = f"""
WITH {LANDING_CTES}, {_snapshot_ctes("instagram", "media")}
SELECT p.municipality, post_no, coalesce(n, 0) AS comment_no, p.id AS platform_id,
       p.item ->> 'permalink' AS url, coalesce(p.item ->> 'caption', '') AS text,
       p.item ->> 'timestamp' AS created_at, p.item ->> 'media_type' AS media_type,
       p.item ->> 'media_url' AS media_url, {extract_json_count("like_count", "p.item")} AS likes,
       {extract_json_count("comments_count", "p.item")} AS comments_count, c.id AS comment_id,
       c.item ->> 'username' AS comment_author, c.item ->> 'text' AS comment_text,
       {extract_json_count("like_count", "c.item")} AS comment_likes
FROM posts p LEFT JOIN children c ON {_child_join_condition("p", "c")}"""

INGEST_THREADS = f"""
WITH {LANDING_CTES}, {_snapshot_ctes("threads", "posts")}
SELECT p.municipality, post_no, coalesce(n, 0) AS reply_no, p.id AS platform_id,
       p.item ->> 'username' AS author, p.item ->> 'permalink' AS url,
       coalesce(p.item ->> 'text', '') AS text, p.item ->> 'timestamp' AS created_at,
       {extract_json_count("like_count", "p.item")} AS likes, {extract_json_count("reply_count", "p.item")} AS replies,
       {extract_json_count("repost_count", "p.item")} AS reposts,
       {extract_json_count("quote_count", "p.item")} AS quotes, c.id AS reply_id,
       c.item ->> 'username' AS reply_author, c.item ->> 'text' AS reply_text,
       c.item ->> 'permalink' AS reply_url, {extract_json_count("like_count", "c.item")} AS reply_likes
FROM posts p LEFT JOIN children c ON {_child_join_condition("p", "c")}"""

# A fetched post can be ingested on the day its last required page lands. Each source's CTEs
# define its added posts and one row per comment on those posts as of the end of each day.
_DAILY_BLUESKY = f"""
bluesky_added AS (
    FROM (SELECT s.* REPLACE (greatest(s.day, t.day) AS day)
          FROM dated_sightings s JOIN dated_pages t ON t.kind = 'thread' AND {_child_join_condition("s", "t")}
          WHERE s.source = 'bluesky'
            AND NOT EXISTS (FROM ingest_state i WHERE i.source = 'bluesky' AND seen_id = id))
    {qualify_first_row("id", f"day, {ARRIVAL_ORDER}")}),
bluesky_comments AS (
    SELECT s.fetch_id, s.pos, today FROM bluesky_added s
    JOIN dated_items t ON t.kind = 'thread' AND {_child_join_condition("s", "t")} JOIN days ON t.day <= today
    WHERE json_type(t.item, '$.post') = 'OBJECT')"""

_DAILY_NEWS = f"""
news_added AS (
    FROM dated_sightings
    WHERE source = 'news' AND title IS NOT NULL AND created_at IS NOT NULL
      AND NOT EXISTS (FROM post_archive WHERE dataset = 'news' AND link = id)
    {qualify_first_row("id", f"day, {ARRIVAL_ORDER}")})"""

_DAILY_REDDIT = f"""
reddit_added AS (
    FROM dated_sightings s
    WHERE source = 'reddit' AND created_utc IS NOT NULL
      AND NOT EXISTS (FROM ingest_state i WHERE i.source = 'reddit'
                      AND i.municipality = s.municipality AND mark >= s.created_utc)
      AND NOT EXISTS (FROM dated_sightings e WHERE e.source = 'reddit'
                      AND e.municipality = s.municipality AND e.run_id < s.run_id
                      AND e.day <= s.day AND e.created_utc >= s.created_utc)),
reddit_clean AS (
    FROM reddit_added
    {qualify_first_row("title, coalesce(author, 'Deleted'), item ->> 'url'", "-run_id, fetch_id, pos")}),
nodes AS (
    SELECT today, run_id, municipality, source, parent_key, id, item ->> 'parent_id' AS parent_id
    FROM dated_items JOIN days ON day <= today
    WHERE source = 'reddit' AND kind = 'comments' AND id IS NOT NULL
      AND (item ->> 'is_more') IS DISTINCT FROM 'true'
    {qualify_first_row("today, run_id, municipality, parent_key, id", ARRIVAL_ORDER)}),
placed AS (
    FROM nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT n.* FROM nodes n JOIN placed p USING (today, run_id, municipality, parent_key)
    WHERE n.parent_id = p.id),
reddit_comments AS (
    SELECT s.fetch_id, s.pos, today FROM reddit_added s JOIN placed p ON {_child_join_condition("s", "p")})"""

_DAILY_YOUTUBE = f"""
youtube_added AS (
    FROM (SELECT s.* REPLACE (greatest(s.day, q.day) AS day)
          FROM dated_sightings s JOIN dated_items q USING (source, run_id, municipality, id)
          WHERE source = 'youtube' AND q.kind = 'search'
            AND NOT EXISTS (FROM stored_videos WHERE video_id = s.id))
    {qualify_first_row("id", f"day, {ARRIVAL_ORDER}")}),
tops AS (
    SELECT t.* REPLACE (greatest(t.day, v.day) AS day), v.id AS video_id
    FROM youtube_added v JOIN dated_items t ON t.kind = 'comment_threads' AND {_child_join_condition("v", "t")}
    WHERE v.comment_count > 0),
brought AS (
    FROM tops
    UNION ALL
    SELECT r.* REPLACE (greatest(r.day, t.day) AS day), video_id
    FROM tops t JOIN dated_items r ON r.kind = 'replies' AND {_child_join_condition("t", "r")}
    WHERE {extract_json_count("snippet.totalReplyCount", "t.item")} > 0),
lines AS (
    SELECT video_id, DATE '-infinity' AS day FROM stored_comments
    UNION ALL
    SELECT video_id, day FROM brought
    WHERE id <> '' AND NOT EXISTS (FROM stored_comments WHERE comment_id = id)
    {qualify_first_row("id", f"day, {ARRIVAL_ORDER}")}),
youtube_comments AS (
    SELECT fetch_id, pos, today
    FROM youtube_added JOIN lines ON video_id = id JOIN days ON lines.day <= today)"""

DAILY_INGEST = f"""
WITH RECURSIVE {build_landing_ctes("landed_at::DATE, fetch_id")},
days AS (SELECT DISTINCT landed_at::DATE AS today FROM landed_pages),
dated_pages AS (SELECT *, landed_at::DATE AS day FROM accepted),
dated_items AS (SELECT items.*, day FROM items JOIN dated_pages USING (fetch_id)),
dated_sightings AS (SELECT sightings.*, day FROM sightings JOIN dated_pages USING (fetch_id)),
{_DAILY_BLUESKY}, {_DAILY_NEWS}, {_DAILY_REDDIT}, {_DAILY_YOUTUBE},
added AS (
    FROM bluesky_added UNION ALL FROM news_added
    UNION ALL FROM reddit_added UNION ALL FROM youtube_added),
comments AS (FROM bluesky_comments UNION ALL FROM reddit_comments UNION ALL FROM youtube_comments)
SELECT fetch_id, pos, a.source, a.run_id, a.id AS platform_id, a.day AS added_on,
       count(*) FILTER (today = a.day) AS first_comments,
       count(*) FILTER (today = (SELECT max(today) FROM days)) AS n_comments,
       a.source = 'reddit' AND c.id IS NULL AS superseded
FROM added a LEFT JOIN comments USING (fetch_id, pos) LEFT JOIN reddit_clean c USING (fetch_id, pos)
GROUP BY ALL"""
