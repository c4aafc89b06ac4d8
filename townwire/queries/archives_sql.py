"""DuckDB reference SQL for the queries in ``archives``."""

from townwire.queries.common_sql import (
    cleaned,
    qualify_first_row,
    folded,
    looks_like_date,
    parse_timestamp,
    words,
)

_POSTS_CTE = f"""
posts AS (
    FROM post_archive WHERE platform_id <> ''
    {qualify_first_row("municipality, dataset, platform_id", "record_no")})"""


def _space_padded_words(text: str) -> str:
    return f"' ' || array_to_string({words(text)}, ' ') || ' '"


FLAT_POST_EXPORT = """
SELECT record_no, created_at, author, text, metrics.likes, metrics.replies,
       coalesce(array_to_string(list_transform(comments, lambda c:
           '[@' || coalesce(c.author, 'None') || ': ' || coalesce(c.text, 'None')
           || ' (Likes: ' || coalesce(c.likes::VARCHAR, 'None') || ')]'), ' | '), '') AS comments
FROM post_archive"""

UNNEST_COMMENTS = """
SELECT record_no, n AS comment_no, platform_id AS post_id, created_at AS post_date,
       text AS post_text, if(n = 0, '', comments[n].comment_id) AS comment_id,
       if(n = 0, '', comments[n].text) AS comment_text
FROM (SELECT *, unnest(if(len(comments) > 0, range(1, len(comments) + 1), [0])) AS n
      FROM post_archive)"""

COMPACT_ARCHIVE = f"""
SELECT *, row_number() OVER (
    PARTITION BY dataset ORDER BY {parse_timestamp("created_at")} DESC NULLS LAST, record_no) AS sort_no
FROM (SELECT dataset, platform_id, record_no, created_at, text,
             count(*) OVER (PARTITION BY dataset, platform_id) AS copies
      FROM post_archive WHERE platform_id <> '' {qualify_first_row("dataset, platform_id", "record_no")})"""

CLEAN_COMMENT_TEXT = f"""
SELECT line_no, {cleaned("comment_text")} AS cleaned,
       comment_text IS NOT NULL AND comment_text <> cleaned AS changed
FROM stored_comments"""

PARSE_CREATED_AT = f"""
SELECT record_no, created_at, {looks_like_date("created_at")} AS looks_like_date,
       {parse_timestamp("created_at")} AS created_ts
FROM post_archive"""

KEYWORD_SEARCH = f"""
SELECT record_no, dataset, municipality, platform_id,
       coalesce(contains({folded("title")}, 'zarnoca'), false) AS in_title,
       coalesce(contains({folded("text")}, 'zarnoca'), false) AS in_text
FROM post_archive WHERE in_title OR in_text"""

MUNICIPALITY_MENTIONS = f"""
WITH watched AS MATERIALIZED (
    SELECT DISTINCT municipality AS mentioned, {_space_padded_words("municipality")} AS phrase FROM run_log),
records AS MATERIALIZED (
    SELECT *, concat({_space_padded_words("title")}, '|', {_space_padded_words("text")}) AS prose FROM post_archive)
SELECT record_no, mentioned, dataset, mentioned = municipality AS is_own
FROM records JOIN watched ON contains(prose, phrase) WHERE trim(phrase) <> ''"""

DAILY_ACTIVITY = f"""
WITH {_POSTS_CTE},
daily AS (
    SELECT municipality, dataset, created_day, count(*) AS n_posts,
           coalesce(sum(len(comments)), 0)::BIGINT AS n_comments
    FROM (SELECT *, {parse_timestamp("created_at")}::DATE AS created_day FROM posts)
    WHERE created_day IS NOT NULL GROUP BY ALL)
SELECT d.*, (sum(e.n_posts) FILTER (d.created_day - e.created_day < 7))::BIGINT AS n_posts_7d,
       min(nullif(d.created_day - e.created_day, 0))::INT AS days_since_previous
FROM daily d JOIN daily e USING (municipality, dataset)
WHERE e.created_day <= d.created_day GROUP BY ALL"""

MOST_DISCUSSED_POSTS = f"""
WITH {_POSTS_CTE},
discussed AS (
    SELECT municipality, record_no, dataset, platform_id, count(*) AS n_comments,
           count(DISTINCT c.author) AS n_commenters,
           coalesce(sum(c.likes), 0)::BIGINT AS comment_likes
    FROM (SELECT *, unnest(comments) AS c FROM posts) GROUP BY ALL)
SELECT municipality,
       row_number() OVER (PARTITION BY municipality ORDER BY n_comments DESC, record_no) AS top_no,
       * EXCLUDE (municipality)
FROM discussed QUALIFY top_no <= 10"""

NEWS_SHARED_ON_REDDIT = f"""
WITH records AS (SELECT *, regexp_extract(url, '^[^?#]*') AS address FROM post_archive),
articles AS (
    FROM records WHERE dataset = 'news' AND address <> '' {qualify_first_row("address", "record_no")}),
posts AS (
    FROM records WHERE dataset = 'reddit' AND platform_id <> ''
    {qualify_first_row("platform_id", "record_no")})
SELECT address, a.title, a.source_name, count(*) AS n_posts,
       coalesce(sum(p.metrics.upvotes), 0)::BIGINT AS upvotes,
       coalesce(sum(len(p.comments)), 0)::BIGINT AS n_comments
FROM articles a JOIN posts p USING (address) GROUP BY ALL"""

SAME_STORY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.record_no AS near, b.record_no AS far
    FROM post_archive a JOIN post_archive b USING (dataset, platform_id) WHERE platform_id <> ''
    UNION SELECT a.record_no, b.record_no
    FROM post_archive a JOIN post_archive b USING (url) WHERE url <> ''
    UNION SELECT a.record_no, b.record_no
    FROM post_archive a JOIN post_archive b USING (municipality, dataset, title) WHERE title <> ''),
reach AS (
    SELECT record_no, record_no AS other FROM post_archive
    UNION SELECT record_no, far FROM reach JOIN links ON near = other)
SELECT r.record_no, min(other) AS group_no, count(*) AS n_records,
       count(DISTINCT dataset) AS n_datasets
FROM reach r JOIN post_archive a ON a.record_no = other GROUP BY r.record_no"""
