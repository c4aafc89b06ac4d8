"""DuckDB SQL equivalents of the queries in ``pages``."""

from townwire.queries.common_sql import (
    ARRIVAL_ORDER,
    CRAWL_KEY,
    LANDING_CTES,
    cleaned,
    extract_json_count,
    format_epoch,
    qualify_first_row,
    parse_timestamp,
)

_ITEM_NO = (
    f"row_number() OVER (PARTITION BY {CRAWL_KEY} ORDER BY fetch_id, pos) AS item_no"
)
_STORED_IDS = """
    SELECT dataset AS source, CASE dataset WHEN 'news' THEN link ELSE platform_id END AS id
    FROM post_archive WHERE dataset <> 'youtube'
    UNION SELECT 'youtube', video_id FROM stored_videos"""
_SEEN_IDS = (
    "SELECT seen_id AS id FROM ingest_state WHERE source = 'bluesky' AND seen_id <> ''"
)

UNNEST_PAGES = f"""
WITH {LANDING_CTES}
SELECT fetch_id, pos, {CRAWL_KEY}, page_no, {_ITEM_NO}, id AS item_id FROM items"""

REJECTED_PAGES = f"""
WITH {LANDING_CTES}
SELECT f.fetch_id, run_id, source, kind, f.status, coalesce(f.fault, 'superseded') AS reason,
       a.fetch_id IS NOT NULL AS recovered
FROM fetches f LEFT JOIN accepted a USING ({CRAWL_KEY}, page_no)
WHERE f.fetch_id IS DISTINCT FROM a.fetch_id"""

UNIFY_POSTS = f"""
WITH {LANDING_CTES},
latest AS (
    SELECT * REPLACE (if(source = 'reddit', {format_epoch("created_utc")}, created_at) AS created_at)
    FROM sightings {qualify_first_row("source, id", "run_id DESC, fetch_id, pos")})
SELECT source, id AS platform_id, run_id, municipality, title,
       if(source = 'reddit', coalesce(author, 'Deleted'), author) AS author,
       if(source = 'reddit', {cleaned("text")}, coalesce(text, '')) AS text,
       created_at, {parse_timestamp("created_at")} AS created_ts,
       if(source = 'youtube', coalesce(likes, 0), likes) AS likes,
       if(source = 'youtube', coalesce(comment_count, 0), comment_count) AS comment_count
FROM latest"""

UNIFY_COMMENTS = f"""
WITH {LANDING_CTES}
SELECT fetch_id, pos, 0 AS sub_pos, source, parent_key, NULL::VARCHAR AS comment_id,
       item ->> '$.post.author.handle' AS author, item ->> '$.post.record.text' AS text,
       {extract_json_count("post.like_count")} AS likes, NULL::VARCHAR AS created_at
FROM items WHERE kind = 'thread' AND json_type(item, '$.post') = 'OBJECT'
UNION ALL
SELECT fetch_id, pos, 0, source, parent_key, id, coalesce(item ->> '$.author.name', 'Deleted'),
       {cleaned("item ->> 'body'")}, {extract_json_count("score")}, NULL
FROM items
WHERE source = 'reddit' AND kind = 'comments' AND (item ->> 'is_more') IS DISTINCT FROM 'true'
UNION ALL
SELECT fetch_id, pos, 0, source, parent_key, id, c ->> 'authorDisplayName', c ->> 'textDisplay',
       {extract_json_count("likeCount", "c")}, c ->> 'publishedAt'
FROM (SELECT *, json_extract(item, if(kind = 'replies', '$', '$.snippet.topLevelComment')
                                   || '.snippet') AS c
      FROM items WHERE source = 'youtube' AND kind IN ('comment_threads', 'replies'))
UNION ALL
SELECT fetch_id, pos, 0, source, parent_key, id, item ->> 'username', item ->> 'text',
       {extract_json_count("like_count")}, item ->> 'timestamp'
FROM items WHERE source IN ('instagram', 'threads') AND kind IN ('comments', 'replies')
UNION ALL
SELECT fetch_id, pos, (n - 1)::INT, source, id, c ->> 'id', c ->> '$.from.name', c ->> 'message',
       NULL, c ->> 'created_time'
FROM (SELECT *, unnest(list) AS c, generate_subscripts(list, 1) AS n
      FROM (SELECT *, item -> '$.comments.data[*]' AS list FROM items WHERE source = 'facebook'))"""

UNSEEN_POSTS = f"""
WITH {LANDING_CTES},
known AS (
    SELECT * FROM ({_STORED_IDS}) WHERE source <> 'bluesky'
    UNION SELECT 'bluesky', id FROM ({_SEEN_IDS}))
SELECT source, id AS platform_id, run_id, municipality,
       count(*) OVER (PARTITION BY source, id) AS n_sightings
FROM sightings ANTI JOIN known USING (source, id)
{qualify_first_row("source, id", ARRIVAL_ORDER)}"""

INGEST_COUNTS_PER_RUN = f"""
WITH {LANDING_CTES},
runs AS (SELECT source, run_id, count(DISTINCT id) AS n_sighted FROM sightings GROUP BY ALL),
ids AS (
    SELECT source, id, run_id FROM sightings
    UNION SELECT source, id, NULL FROM ({_STORED_IDS}) WHERE id <> ''),
counted AS (
    SELECT source, r.run_id, n_sighted,
           count(DISTINCT id) FILTER (coalesce(i.run_id < r.run_id, true)) AS n_existing,
           count(DISTINCT id) FILTER (coalesce(i.run_id <= r.run_id, true)) AS n_accumulated
    FROM runs r JOIN ids i USING (source) GROUP BY ALL)
SELECT source, run_id, n_sighted, n_existing, n_accumulated - n_existing AS n_new, n_accumulated
FROM counted"""

ENGAGEMENT_GROWTH = f"""
WITH {LANDING_CTES},
spans AS (
    SELECT source, id AS platform_id, count(DISTINCT run_id) AS n_runs,
           first(likes ORDER BY {ARRIVAL_ORDER}) AS first_likes,
           last(likes ORDER BY {ARRIVAL_ORDER}) AS last_likes,
           (epoch_us(last(fetched_at ORDER BY {ARRIVAL_ORDER}))
            - epoch_us(first(fetched_at ORDER BY {ARRIVAL_ORDER}))) / 864e8 AS days
    FROM sightings WHERE likes IS NOT NULL GROUP BY source, id)
SELECT * EXCLUDE (days), last_likes - first_likes AS gain,
       CASE WHEN days > 0 THEN gain / days END AS gain_per_day
FROM spans WHERE n_runs >= 2"""

TOP_PER_LISTING = f"""
WITH {LANDING_CTES}
SELECT {CRAWL_KEY}, {_ITEM_NO}, id AS platform_id
FROM items WHERE source || ' ' || kind IN ('reddit hot', 'reddit controversial', 'bluesky search')
QUALIFY item_no <= if(kind = 'controversial', 1000, 500)"""

PAGE_YIELD = f"""
WITH {LANDING_CTES},
posts AS (SELECT * FROM sightings WHERE source = 'bluesky'),
fresh AS (
    SELECT * FROM posts p
    WHERE id NOT IN ({_SEEN_IDS})
      AND NOT EXISTS (FROM posts e WHERE e.id = p.id AND e.run_id < p.run_id)),
yields AS (
    SELECT fetch_id, run_id, municipality, parent_key, page_no,
           (SELECT count(*) FROM items i WHERE i.fetch_id = a.fetch_id) AS n_items,
           (SELECT count(*) FROM fresh f WHERE f.fetch_id = a.fetch_id) AS n_new
    FROM accepted a WHERE source = 'bluesky' AND kind = 'search')
SELECT * EXCLUDE (parent_key), EXISTS (
    FROM yields e
    WHERE (e.run_id, e.municipality, e.parent_key) = (y.run_id, y.municipality, y.parent_key)
      AND e.page_no < y.page_no AND e.n_new = 0) AS after_stop
FROM yields y"""

RECONCILE_SEEN_STATE = f"""
WITH {LANDING_CTES},
seen AS ({_SEEN_IDS}),
archived AS (SELECT platform_id FROM post_archive WHERE dataset = 'bluesky' AND platform_id <> ''),
lone AS (
    SELECT id AS platform_id, 'seen_not_stored' AS problem FROM (FROM seen EXCEPT FROM archived)
    UNION ALL SELECT platform_id, 'stored_not_seen' FROM (FROM archived EXCEPT FROM seen))
SELECT *, (SELECT max(run_id) FROM sightings WHERE source = 'bluesky' AND id = platform_id)
          AS last_run_id
FROM lone"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {LANDING_CTES},
fields AS (
    SELECT DISTINCT source, kind, unnest(json_keys(item)) AS field
    FROM items WHERE source <> 'news')
SELECT source, kind, run_id, field, count(*) AS n_items,
       count(*) FILTER (list_contains(json_keys(item), field)) AS n_present,
       count(*) FILTER (json_type(item, '$."' || field || '"') = 'NULL') AS n_null
FROM items JOIN fields USING (source, kind) GROUP BY ALL"""

UNFINISHED_CRAWLS = f"""
WITH {LANDING_CTES},
crawls AS (SELECT {CRAWL_KEY}, count(fault) AS n_failed FROM fetches GROUP BY ALL),
progress AS (
    SELECT {CRAWL_KEY}, list(page_no) AS numbers,
           arg_max(concat(body ->> 'cursor', body ->> 'after', body ->> 'nextPageToken',
                          body ->> '$.paging.next') <> '', page_no) AS has_more
    FROM accepted GROUP BY ALL),
judged AS (
    SELECT *, coalesce(list_filter(range(1, len(numbers) + 2),
                                   lambda n: NOT list_contains(numbers, n))[1], 1) AS resume_page
    FROM crawls LEFT JOIN progress USING ({CRAWL_KEY}))
SELECT {CRAWL_KEY},
       CASE WHEN numbers IS NULL THEN 'nothing' WHEN list_max(numbers) > resume_page THEN 'gap'
            WHEN has_more THEN 'cut_short' END AS problem,
       resume_page::INT AS resume_page, coalesce(len(numbers), 0) AS n_accepted, n_failed
FROM judged WHERE problem IS NOT NULL"""

RUN_SUMMARY = """
WITH entries AS (SELECT DISTINCT *, status IS DISTINCT FROM 'sucesso' AS bad FROM run_log),
levels AS (
    SELECT *, 'source' AS level FROM entries
    UNION ALL SELECT * REPLACE ('' AS source), 'run' FROM entries)
SELECT run_id, level, source, count(*) AS attempts, count(*) FILTER (bad) AS failed,
       if(bool_or(bad), 'ERRO', 'OK') AS status, coalesce(sum(seconds), 0) AS seconds,
       last(error ORDER BY started_at, entry_id) FILTER (bad AND error IS NOT NULL) AS last_error
FROM levels GROUP BY run_id, level, source"""

FAILURE_STREAKS = """
WITH runs AS (
    SELECT municipality, source, run_id, count(DISTINCT entry_id) AS attempts,
           count(*) FILTER (status = 'sucesso') = 0 AS failed
    FROM run_log GROUP BY ALL),
islands AS (
    SELECT *, max(run_id) OVER (PARTITION BY municipality, source) AS latest,
           row_number() OVER (PARTITION BY municipality, source ORDER BY run_id)
           - row_number() OVER (PARTITION BY municipality, source, failed ORDER BY run_id) AS island
    FROM runs)
SELECT municipality, source, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(*) AS n_runs, sum(attempts)::BIGINT AS n_attempts, max(run_id) = latest AS ongoing
FROM islands WHERE failed GROUP BY municipality, source, island, latest HAVING count(*) >= 2"""
