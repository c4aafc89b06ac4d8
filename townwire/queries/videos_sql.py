"""DuckDB SQL reference implementations of the queries in ``videos``."""

from townwire.queries.common_sql import (
    ARRIVAL_ORDER,
    LANDING_CTES,
    extract_json_count,
    qualify_first_row,
    parse_timestamp,
)

_VIDEOS_CTE = f"videos AS (FROM stored_videos WHERE video_id <> '' {qualify_first_row('video_id', 'line_no')})"
_REPLY_COUNT = extract_json_count("snippet.totalReplyCount", "t.item")
_CANDIDATES_CTE = f"""
candidates AS (
    SELECT municipality, id AS video_id,
           row_number() OVER (PARTITION BY municipality ORDER BY {ARRIVAL_ORDER}) AS place
    FROM (FROM items
          WHERE source = 'youtube' AND kind = 'search' AND id <> ''
            AND NOT EXISTS (FROM stored_videos WHERE video_id = id)
          {qualify_first_row("municipality, id", ARRIVAL_ORDER)}))"""

YOUTUBE_VIDEOS = f"""
WITH {LANDING_CTES}
SELECT fetch_id, pos, id AS video_id, 'https://www.youtube.com/watch?v=' || id AS video_url, title,
       text AS description, author AS channel, created_at AS published_date,
       coalesce({extract_json_count("statistics.viewCount")}, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(comment_count, 0) AS comments_count
FROM sightings WHERE source = 'youtube'"""

YOUTUBE_COMMENT_ROWS = f"""
WITH {LANDING_CTES},
tops AS (FROM items WHERE kind = 'comment_threads'),
listed AS (
    SELECT id AS comment_id, parent_key AS video_id, NULL AS parent_id,
           item -> '$.snippet.topLevelComment.snippet' AS c, [run_id, fetch_id, pos] AS place
    FROM tops
    UNION ALL
    SELECT r.id, t.parent_key, t.id, r.item -> 'snippet',
           [t.run_id, t.fetch_id, t.pos, r.fetch_id, r.pos]
    FROM tops t JOIN items r USING (run_id, municipality, source)
    WHERE r.kind = 'replies' AND r.parent_key = t.id AND {_REPLY_COUNT} > 0)
SELECT comment_id, video_id, row_number() OVER (PARTITION BY video_id ORDER BY place) AS comment_no,
       parent_id, c ->> 'authorDisplayName' AS author, c ->> 'textDisplay' AS comment_text,
       {extract_json_count("likeCount", "c")} AS likes, c ->> 'publishedAt' AS published_date
FROM (FROM listed WHERE comment_id <> '' {qualify_first_row("comment_id", "place")})"""

REBUILD_YOUTUBE_ARCHIVE = f"""
WITH {_VIDEOS_CTE}
SELECT video_id AS platform_id,
       count(c.line_no) OVER (PARTITION BY video_id ORDER BY c.line_no) AS comment_no,
       channel AS author, views, count(c.line_no) OVER (PARTITION BY video_id) AS n_comments,
       comment_id, nullif(parent_id, '') AS parent_id, c.author AS comment_author, comment_text,
       c.likes AS comment_likes
FROM videos LEFT JOIN stored_comments c USING (video_id)"""

REFRESH_STORED_VIDEOS = f"""
WITH {LANDING_CTES}, {_VIDEOS_CTE},
latest AS (FROM sightings WHERE source = 'youtube' {qualify_first_row("id", "run_id DESC, fetch_id, pos")})
SELECT id AS video_id, if(id IN (SELECT video_id FROM videos), 'updated', 'inserted') AS action,
       run_id, title, author AS channel, coalesce({extract_json_count("statistics.viewCount")}, 0) AS views,
       coalesce(likes, 0) AS likes, coalesce(comment_count, 0) AS comments_count
FROM latest
UNION ALL
SELECT video_id, 'kept', NULL, title, channel, views, likes, comments_count
FROM videos WHERE video_id NOT IN (SELECT id FROM latest)"""

ADMIT_VIDEOS_TO_CAP = f"""
WITH {LANDING_CTES}, {_CANDIDATES_CTE}
FROM (SELECT municipality, video_id, place AS admit_no,
             (SELECT count(DISTINCT nullif(s.video_id, '')) FROM stored_videos s
              WHERE s.municipality = c.municipality) AS n_known,
             video_id IN (SELECT id FROM sightings WHERE source = 'youtube') AS has_details
      FROM candidates c)
WHERE admit_no <= 800 - n_known"""

VIDEO_ID_BATCHES = f"""
WITH {LANDING_CTES}, {_CANDIDATES_CTE}
SELECT municipality, (place - 1) // 50 AS batch_no, count(*) AS n_ids,
       string_agg(video_id, ',' ORDER BY place) AS ids
FROM candidates GROUP BY ALL"""

COMMENT_FETCH_WORKLIST = f"""
WITH {LANDING_CTES},
parents AS (
    SELECT 'comment_threads' AS kind, id AS parent_key, comment_count AS n
    FROM sightings WHERE source = 'youtube'
    UNION ALL
    SELECT 'replies', id, {_REPLY_COUNT} FROM items t WHERE kind = 'comment_threads' AND id <> '')
SELECT kind, parent_key, max(n) AS declared, count(DISTINCT fetch_id) AS n_pages,
       count(fetch_id) = 0 AS pending
FROM parents LEFT JOIN (FROM accepted WHERE source = 'youtube') USING (kind, parent_key)
WHERE n > 0 GROUP BY kind, parent_key"""

COMMENT_COVERAGE = f"""
WITH {_VIDEOS_CTE},
lines AS (
    SELECT *, parent_id <> '' AND NOT EXISTS (
        FROM stored_comments p WHERE p.video_id = c.video_id AND p.comment_id = c.parent_id
    ) AS is_orphan
    FROM stored_comments c WHERE video_id <> ''),
counted AS (
    SELECT video_id, declared, count(line_no) AS n_lines,
           count(DISTINCT nullif(comment_id, '')) AS n_comments,
           count(*) FILTER (is_orphan) AS n_orphan_replies
    FROM (SELECT video_id, coalesce(comments_count, 0) AS declared FROM videos)
    FULL JOIN lines USING (video_id) GROUP BY ALL)
SELECT *, CASE WHEN declared IS NULL THEN 'no_video' WHEN n_comments < declared THEN 'short'
               WHEN n_comments > declared THEN 'over' ELSE 'complete' END AS verdict
FROM counted"""

APPROX_FREQUENT_COMMENTERS = """
SELECT author, count(*) AS n_comments, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM stored_comments WHERE author <> '' GROUP BY author QUALIFY n_comments * 1000 >= n_total"""

# The exact counts that ``approx_distinct_commenters`` estimates.
EXACT_DISTINCT_COMMENTERS = f"""
WITH {_VIDEOS_CTE},
written AS (
    SELECT municipality, author,
           unnest(['all',
                   coalesce(strftime({parse_timestamp("c.published_date")}, '%Y-%m'), 'unknown')])
           AS period
    FROM stored_comments c JOIN videos USING (video_id) WHERE author <> '')
SELECT municipality, period, count(*) AS n_comments, count(DISTINCT author) AS n_authors
FROM written GROUP BY ALL"""
