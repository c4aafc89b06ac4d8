"""DuckDB SQL fragments shared by the reference queries.

The reference queries favor readability over performance. SQL has no XML or HTML parser, so markup
is parsed with regexes that assume well-formed documents; the tests cover malformed ones separately.
"""

from html.entities import name2codepoint

WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
ARRIVAL_ORDER = "run_id, fetch_id, pos"
CRAWL_KEY = "run_id, municipality, source, kind, parent_key"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def folded(text: str) -> str:
    return strip_whitespace(f"lower(strip_accents({text}))")


def words(text: str) -> str:
    return rf"regexp_extract_all({folded(text)}, '[\p{{L}}\p{{N}}]+')"


def cleaned(text: str) -> str:
    without_tags = f"regexp_replace(coalesce({text}, ''), '<[^>]+>', '', 'g')"
    return rf"regexp_replace({without_tags}, '[^\p{{L}}\p{{N}}_.,!?{WHITESPACE_PATTERN[1:-1]}]', '', 'g')"


def extract_publisher(title: str) -> str:
    last_segment = strip_whitespace(f"string_split({title}, ' - ')[-1]")
    return f"CASE WHEN contains({title}, ' - ') THEN {last_segment} ELSE '' END"


def unescape_html(text: str) -> str:
    """Build a SQL expression that decodes named and numeric HTML character references."""
    entities = ", ".join(
        f"'{name}': {code}" for name, code in {**name2codepoint, "apos": 39}.items()
    )
    return rf"""array_to_string(list_transform(
        regexp_extract_all({text}, '&#?\w+;|[^&]+|&'),
        lambda p: CASE WHEN p NOT LIKE '&%;' THEN p
                       WHEN p ILIKE '&#x%' THEN chr(try_cast('0x' || p[4:-2] AS INT))
                       WHEN p LIKE '&#%' THEN chr(try_cast(p[3:-2] AS INT))
                       ELSE coalesce(chr((MAP {{{entities}}})[p[2:-2]]), p) END), '')"""


def looks_like_date(text: str) -> str:
    date_pattern = r"^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|[A-Z][a-z]{2}, \d\d? [A-Z][a-z]{2} \d{4}|\d{10,13}$)"
    return (
        f"coalesce(regexp_matches({strip_whitespace(text)}, '{date_pattern}'), false)"
    )


def parse_timestamp(text: str) -> str:
    """Build a SQL expression that parses ``text`` to a timezone-naive timestamp in UTC."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return rf"""list_transform([{strip_whitespace(text)}], lambda d: CASE
        WHEN d SIMILAR TO '\d{{4}}-\d\d-\d\d([T ]{time_pattern}(\.\d{{1,6}})?)?'
            THEN try_cast(d AS TIMESTAMP)
        WHEN d SIMILAR TO '\d{{4}}-\d\d-\d\d[T ]{time_pattern}(\.\d{{1,6}})?(Z|[+-]\d\d:?\d\d)'
            THEN try_cast(d AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        WHEN d SIMILAR TO '[A-Z][a-z]{{2}}, \d\d? [A-Z][a-z]{{2}} \d{{4}} {time_pattern} (GMT|[+-]\d{{4}})'
            THEN try_strptime(replace(d[6:], 'GMT', '+0000'), '%d %b %Y %H:%M:%S %z')
                 AT TIME ZONE 'UTC'
        WHEN d SIMILAR TO '\d\d/\d\d/\d{{4}}' THEN try_strptime(d, '%d/%m/%Y')
        WHEN d SIMILAR TO '\d{{10}}' THEN make_timestamp(try_cast(d AS BIGINT) * 1000000)
        WHEN d SIMILAR TO '\d{{11,13}}' THEN make_timestamp(try_cast(d AS BIGINT) * 1000) END)[1]"""


def format_epoch(seconds: str) -> str:
    return f"strftime(make_timestamp(floor({seconds})::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S')"


def extract_json_count(path: str, item: str = "item") -> str:
    """Build a SQL expression that extracts the integer at a JSON path, or null if there is none."""
    return rf"try_cast(regexp_extract({item} ->> '$.{path}', '^-?\d+$') AS BIGINT)"


def qualify_first_row(keys: str, order_by: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def _feed_field(name: str) -> str:
    raw = f"regexp_extract(entry, '(?s)<{name}>(.*?)</{name}>', 1)"
    text = f"CASE WHEN {raw} LIKE '<![CDATA[%' THEN {raw}[10:-4] ELSE {unescape_html(raw)} END"
    return f"'{name}', nullif({strip_whitespace(text)}, '')"


_FETCH_CTES = r"""
fetches AS (
    SELECT *, CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status <> 200 THEN 'http_error'
        WHEN source = 'news' THEN CASE
            WHEN regexp_full_match(payload, '(?s)(<\?xml[^>]*>)?\s*<rss[ >].*</rss>\s*') THEN NULL
            ELSE 'malformed' END
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN list_contains(json_keys(body), 'error') THEN 'api_error' END AS fault
    FROM (SELECT *, try_cast(payload AS JSON) AS body
          FROM (SELECT DISTINCT * FROM landed_pages)))"""

_ITEM_CTES = rf"""
item_lists AS (
    SELECT fetch_id, {CRAWL_KEY}, page_no, fetched_at, CASE
        WHEN endpoint = 'news feed' THEN list_transform(
            regexp_extract_all(payload, '(?s)<item>(.*?)</item>', 1),
            lambda entry: json_object({", ".join(map(_feed_field, ("link", "title", "pubDate")))}))
        WHEN endpoint = 'bluesky search' THEN body -> '$.posts[*]'
        WHEN endpoint = 'bluesky thread' THEN body -> '$.thread.replies[*]'
        WHEN endpoint = 'map ways' THEN body -> '$.elements[*]'
        WHEN endpoint IN ('reddit hot', 'reddit controversial', 'reddit comments', 'youtube search',
                          'youtube videos', 'youtube comment_threads', 'youtube replies')
            THEN body -> '$.items[*]'
        WHEN endpoint IN ('facebook posts', 'instagram media', 'instagram comments',
                          'threads posts', 'threads replies')
            THEN body -> '$.data[*]' END AS list
    FROM (SELECT *, source || ' ' || kind AS endpoint FROM fetches WHERE fault IS NULL)),
sound_items AS (
    SELECT *, CASE source || ' ' || kind
        WHEN 'bluesky search' THEN item ->> 'uri'
        WHEN 'bluesky thread' THEN NULL
        WHEN 'news feed' THEN item ->> 'link'
        WHEN 'youtube search' THEN item ->> '$.id.videoId'
        WHEN 'youtube comment_threads' THEN item ->> '$.snippet.topLevelComment.id'
        ELSE item ->> 'id' END AS id
    FROM (SELECT * EXCLUDE (list), unnest(list) AS item,
                 (generate_subscripts(list, 1) - 1)::INT AS pos
          FROM item_lists)),
items AS (SELECT * FROM sound_items WHERE fetch_id IN (SELECT fetch_id FROM accepted)),
sound_sightings AS (
    SELECT *,
        CASE WHEN source = 'youtube' THEN item ->> '$.snippet.title'
             WHEN source IN ('reddit', 'news') THEN item ->> 'title' END AS title,
        CASE source WHEN 'bluesky' THEN item ->> '$.author.handle'
                    WHEN 'reddit' THEN item ->> '$.author.name'
                    WHEN 'youtube' THEN item ->> '$.snippet.channelTitle'
                    WHEN 'threads' THEN item ->> 'username' END AS author,
        CASE source WHEN 'bluesky' THEN item ->> '$.record.text'
                    WHEN 'reddit' THEN item ->> 'selftext'
                    WHEN 'youtube' THEN item ->> '$.snippet.description'
                    WHEN 'facebook' THEN item ->> 'message'
                    WHEN 'instagram' THEN item ->> 'caption'
                    WHEN 'threads' THEN item ->> 'text' END AS text,
        CASE source WHEN 'bluesky' THEN item ->> '$.record.created_at'
                    WHEN 'youtube' THEN item ->> '$.snippet.publishedAt'
                    WHEN 'news' THEN item ->> 'pubDate'
                    WHEN 'facebook' THEN item ->> 'created_time'
                    ELSE item ->> 'timestamp' END AS created_at,
        try_cast(item ->> 'created_utc' AS DOUBLE) AS created_utc,
        CASE WHEN source = 'reddit' THEN {extract_json_count("score")}
             WHEN source = 'youtube' THEN {extract_json_count("statistics.likeCount")}
             WHEN source <> 'facebook' THEN {extract_json_count("like_count")} END AS likes,
        CASE WHEN source = 'reddit' THEN {extract_json_count("num_comments")}
             WHEN source = 'youtube' THEN {extract_json_count("statistics.commentCount")}
             WHEN source = 'instagram' THEN {extract_json_count("comments_count")}
             WHEN source <> 'facebook' THEN {extract_json_count("reply_count")} END AS comment_count
    FROM sound_items
    WHERE id <> '' AND source || ' ' || kind IN (
        'bluesky search', 'reddit hot', 'reddit controversial', 'youtube videos', 'news feed',
        'facebook posts', 'instagram media', 'threads posts')),
sightings AS (SELECT * FROM sound_sightings WHERE fetch_id IN (SELECT fetch_id FROM accepted))"""


def build_landing_ctes(order_by: str) -> str:
    """Build the fetches, accepted, sound_items, items, sound_sightings and sightings CTEs."""
    accepted = f"FROM fetches WHERE fault IS NULL {qualify_first_row(f'{CRAWL_KEY}, page_no', order_by)}"
    return f"{_FETCH_CTES}, accepted AS ({accepted}), {_ITEM_CTES}"


LANDING_CTES = build_landing_ctes("fetch_id")
