"""DuckDB SQL equivalents of the queries in ``news``."""

from townwire.queries.common_sql import (
    ARRIVAL_ORDER,
    LANDING_CTES,
    WHITESPACE_PATTERN,
    unescape_html,
    qualify_first_row,
    parse_timestamp,
    extract_publisher,
)


def _html_to_text(html_expr: str) -> str:
    without_inline_tags = rf"regexp_replace({html_expr}, '</?(a|b|i|em|strong|span)(\s[^>]*)?>', '', 'gi')"
    without_tags = (
        f"regexp_replace({without_inline_tags}, '<[A-Za-z/!][^>]*>', ' ', 'g')"
    )
    return f"trim(regexp_replace(coalesce({unescape_html(without_tags)}, ''), '{WHITESPACE_PATTERN}+', ' ', 'g'))"


def _element_pattern(*tags: str) -> str:
    return "|".join(rf"<{tag}(\s[^>]*)?>.*?</{tag}>" for tag in tags)


# Defines the ``bodies`` and ``urls`` CTEs.
ARTICLE_CTES = rf"""
contents AS (
    SELECT url, download_id, regexp_replace(
        regexp_replace(html, '<!--.*?-->|{_element_pattern("script", "style")}', '', 'gis'),
        '{_element_pattern("head", "nav", "header", "footer", "aside")}', '', 'gis') AS page
    FROM article_pages WHERE status = 200 AND html IS NOT NULL {qualify_first_row("url", "download_id")}),
paragraphs AS (
    SELECT url, unnest(list) AS markup, generate_subscripts(list, 1) AS n
    FROM (SELECT url, regexp_split_to_array(
                     regexp_extract(page, '(?is){_element_pattern("article")}'), '(?i)<p(\s[^>]*)?>')[2:]
                 AS list FROM contents)),
primaries AS (
    SELECT url, string_agg(nullif(text, ''), chr(10) ORDER BY n) AS main
    FROM (SELECT *, {_html_to_text("regexp_replace(markup, '(?is)</p>.*', '')")} AS text FROM paragraphs)
    GROUP BY url HAVING length(main) > 200),
bodies AS (
    SELECT url, download_id,
           CASE WHEN main IS NOT NULL THEN 'primary' WHEN whole <> '' THEN 'fallback'
                ELSE 'none' END AS method,
           coalesce(main, whole) AS text
    FROM (SELECT *, {_html_to_text("page")} AS whole FROM contents) LEFT JOIN primaries USING (url)),
urls AS (SELECT link, min(url) AS url FROM news_links GROUP BY link)"""

_PERIODS_CTE = """
periods AS (
    SELECT 'recent' AS mode, DATE '2026-06-29' AS period_start, DATE '2026-07-06' AS period_end
    UNION ALL
    SELECT 'backfill', first_day::DATE, least(last_day(first_day), DATE '2026-07-06')
    FROM generate_series(DATE '2025-01-01', DATE '2026-07-06', INTERVAL 1 MONTH) t(first_day))"""

FEED_ENTRIES = f"""
WITH {LANDING_CTES}
SELECT fetch_id, pos, municipality, id AS link, item ->> 'title' AS title,
       item ->> 'pubDate' AS published, {extract_publisher("title")} AS source_name,
       CASE WHEN link IS NULL THEN 'no_link' WHEN title IS NULL THEN 'no_title'
            WHEN published IS NULL THEN 'no_date' END AS problem
FROM items WHERE source = 'news'"""

EXTRACT_ARTICLE_TEXT = f"WITH {ARTICLE_CTES} SELECT * FROM bodies"

PUBLISHER_COVERAGE = f"""
WITH {LANDING_CTES}, {ARTICLE_CTES},
entries AS (
    SELECT id AS link, {extract_publisher("title")} AS source_name
    FROM sightings WHERE source = 'news' {qualify_first_row("id", ARRIVAL_ORDER)})
SELECT source_name, count(*) AS n_links, count(url) AS n_resolved, count(method) AS n_downloaded,
       count(*) FILTER (method = 'primary') AS n_primary,
       count(*) FILTER (method = 'fallback') AS n_fallback
FROM entries LEFT JOIN urls USING (link) LEFT JOIN bodies USING (url) GROUP BY source_name"""

ARTICLE_FETCH_WORKLIST = f"""
WITH {LANDING_CTES}, {ARTICLE_CTES}
SELECT link, url, if(url IS NULL, 'resolve', 'download') AS step,
       if(url IS NULL, (SELECT count(*) FROM news_links n WHERE n.link = e.link),
                       (SELECT count(*) FROM article_pages a WHERE a.url = urls.url)) AS n_attempts
FROM (SELECT DISTINCT id AS link FROM sightings WHERE source = 'news') e
LEFT JOIN urls USING (link) ANTI JOIN bodies USING (url)"""

BACKFILL_NEWS = f"""
WITH {LANDING_CTES}, {ARTICLE_CTES}, {_PERIODS_CTE},
history AS (SELECT * FROM periods WHERE mode = 'backfill'),
dated AS (
    SELECT *, {parse_timestamp("created_at")}::DATE AS created_day
    FROM sightings WHERE source = 'news' AND title IS NOT NULL),
entries AS (
    SELECT id AS link, period_start,
           EXISTS (FROM post_archive a WHERE dataset = 'news' AND a.link = id) AS is_stored
    FROM dated JOIN history ON created_day BETWEEN period_start AND period_end
    {qualify_first_row("id", ARRIVAL_ORDER)})
SELECT period_start, period_end, count(link) AS links,
       count(*) FILTER (is_stored) AS already_stored, count(*) FILTER (NOT is_stored) AS added,
       count(*) FILTER (NOT is_stored AND text <> '') AS added_with_text
FROM history LEFT JOIN entries USING (period_start) LEFT JOIN urls USING (link)
     LEFT JOIN bodies USING (url)
GROUP BY ALL"""

NEWS_SEARCH_URLS = f"""
WITH {_PERIODS_CTE}
SELECT *, 'https://news.example/rss/search?q='
          || replace(concat(lower(municipality), ' after:', period_start, ' before:', period_end),
                     ' ', '+')
          || '&hl=pt-PT&gl=PT&ceid=PT:pt' AS url
FROM (SELECT DISTINCT municipality FROM run_log), periods"""

ASSIGN_PERIODS = f"""
WITH {_PERIODS_CTE}
SELECT record_no, mode, period_start, period_end, dataset, created_day
FROM (SELECT *, {parse_timestamp("created_at")}::DATE AS created_day FROM post_archive)
JOIN periods ON created_day BETWEEN period_start AND period_end"""
