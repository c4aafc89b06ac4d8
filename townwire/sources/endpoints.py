"""Endpoint definitions: the path to the items in each API response and their field mappings.

All endpoints map to a common set of column names, so pages from multiple platforms can be read in
a single scan. To support another JSON endpoint, add an entry here.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from townwire.schemas import to_struct_ddl


@dataclass(frozen=True)
class FieldType:
    """A field's column type, its JSON read type, and the SQL template for the conversion."""

    column: str
    json: str
    conversion: str = "{}"


_TEXT = FieldType("string", "string")
# Read counts as strings before casting, so "12" becomes 12 while 12.5 and true become null.
_COUNT = FieldType("bigint", "string", "try_cast({} AS bigint)")
_EMBEDDED_COMMENTS = "array<struct<id string, message string, `from` struct<name string>, created_time string>>"
_FIELD_TYPES = {
    **dict.fromkeys(("likes", "comment_count", "views", "reposts", "quotes"), _COUNT),
    "created_utc": FieldType("double", "string", "nanvl(try_cast({} AS double), NULL)"),
    "is_more": FieldType("boolean", "string", "{} <=> 'true'"),
    "has_post": FieldType("boolean", "struct<>", "{} IS NOT NULL"),
    "embedded_comments": FieldType(_EMBEDDED_COMMENTS, _EMBEDDED_COMMENTS),
}


def field_type(name: str) -> FieldType:
    """Return the type of an item column, defaulting to string."""
    return _FIELD_TYPES.get(name, _TEXT)


def _nested_type(types_by_path: Mapping[str, str]) -> str:
    """Build a nested struct type from a mapping of dotted field paths to types."""
    leaf_fields = {
        path: data_type for path, data_type in types_by_path.items() if "." not in path
    }
    nested_fields: dict[str, dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        parent, dot, subpath = path.partition(".")
        if dot:
            nested_fields.setdefault(parent, {})[subpath] = data_type
    return to_struct_ddl(
        leaf_fields
        | {parent: _nested_type(children) for parent, children in nested_fields.items()}
    )


@dataclass(frozen=True, eq=False)
class Endpoint:
    """Response layout shared by one or more page kinds from a single source."""

    source: str
    kinds: tuple[str, ...]
    items_at: str
    fields: Mapping[str, str]

    @property
    def condition(self) -> str:
        """SQL predicate that matches this endpoint's pages."""
        kinds = ", ".join(f"'{kind}'" for kind in self.kinds)
        return f"(source = '{self.source}' AND kind IN ({kinds}))"

    def item_type(self, columns: Sequence[str]) -> str:
        """Return the item's struct type, pruned to the fields required by ``columns``."""
        mapped_columns = (name for name in columns if name in self.fields)
        return _nested_type(
            {self.fields[name]: field_type(name).json for name in mapped_columns}
        )

    def flat_item(self, item: str, columns: Sequence[str]) -> str:
        """Build SQL that flattens ``item`` into a struct of ``columns``; unmapped columns are null."""

        def build_field_sql(name: str) -> str:
            type_spec = field_type(name)
            if name not in self.fields:
                return f"CAST(NULL AS {type_spec.column})"
            return type_spec.conversion.format(f"{item}.{self.fields[name]}")

        return f"struct({', '.join(f'{build_field_sql(name)} AS {name}' for name in columns)})"


BLUESKY_SEARCH = Endpoint(
    "bluesky",
    ("search",),
    "posts",
    {
        "item_id": "uri",
        "author": "author.handle",
        "text": "record.text",
        "created_at": "record.created_at",
        "likes": "like_count",
        "comment_count": "reply_count",
    },
)
BLUESKY_THREAD = Endpoint(
    "bluesky",
    ("thread",),
    "thread.replies",
    {
        "has_post": "post",
        "author": "post.author.handle",
        "text": "post.record.text",
        "likes": "post.like_count",
    },
)
REDDIT_LISTING = Endpoint(
    "reddit",
    ("hot", "controversial"),
    "items",
    {
        "item_id": "id",
        "title": "title",
        "author": "author.name",
        "text": "selftext",
        "created_utc": "created_utc",
        "url": "url",
        "likes": "score",
        "comment_count": "num_comments",
    },
)
REDDIT_COMMENTS = Endpoint(
    "reddit",
    ("comments",),
    "items",
    {
        "item_id": "id",
        "parent_id": "parent_id",
        "is_more": "is_more",
        "author": "author.name",
        "text": "body",
        "likes": "score",
    },
)
YOUTUBE_SEARCH = Endpoint("youtube", ("search",), "items", {"item_id": "id.videoId"})
YOUTUBE_VIDEOS = Endpoint(
    "youtube",
    ("videos",),
    "items",
    {
        "item_id": "id",
        "title": "snippet.title",
        "author": "snippet.channelTitle",
        "text": "snippet.description",
        "created_at": "snippet.publishedAt",
        "views": "statistics.viewCount",
        "likes": "statistics.likeCount",
        "comment_count": "statistics.commentCount",
    },
)
YOUTUBE_THREADS = Endpoint(
    "youtube",
    ("comment_threads",),
    "items",
    {
        "item_id": "snippet.topLevelComment.id",
        "author": "snippet.topLevelComment.snippet.authorDisplayName",
        "text": "snippet.topLevelComment.snippet.textDisplay",
        "created_at": "snippet.topLevelComment.snippet.publishedAt",
        "likes": "snippet.topLevelComment.snippet.likeCount",
        "comment_count": "snippet.totalReplyCount",
    },
)
YOUTUBE_REPLIES = Endpoint(
    "youtube",
    ("replies",),
    "items",
    {
        "item_id": "id",
        "author": "snippet.authorDisplayName",
        "text": "snippet.textDisplay",
        "created_at": "snippet.publishedAt",
        "likes": "snippet.likeCount",
    },
)
NEWS_FEED = Endpoint(
    "news",
    ("feed",),
    "rss.channel.item",
    {"item_id": "link", "title": "title", "created_at": "pubDate"},
)
FACEBOOK_POSTS = Endpoint(
    "facebook",
    ("posts",),
    "data",
    {
        "item_id": "id",
        "text": "message",
        "created_at": "created_time",
        "embedded_comments": "comments.data",
    },
)
INSTAGRAM_MEDIA = Endpoint(
    "instagram",
    ("media",),
    "data",
    {
        "item_id": "id",
        "text": "caption",
        "created_at": "timestamp",
        "url": "permalink",
        "media_type": "media_type",
        "media_url": "media_url",
        "likes": "like_count",
        "comment_count": "comments_count",
    },
)
INSTAGRAM_COMMENTS = Endpoint(
    "instagram",
    ("comments",),
    "data",
    {
        "item_id": "id",
        "author": "username",
        "text": "text",
        "created_at": "timestamp",
        "likes": "like_count",
    },
)
THREADS_POSTS = Endpoint(
    "threads",
    ("posts",),
    "data",
    {
        "item_id": "id",
        "author": "username",
        "text": "text",
        "created_at": "timestamp",
        "url": "permalink",
        "media_type": "media_type",
        "likes": "like_count",
        "comment_count": "reply_count",
        "reposts": "repost_count",
        "quotes": "quote_count",
    },
)
THREADS_REPLIES = Endpoint(
    "threads",
    ("replies",),
    "data",
    {
        "item_id": "id",
        "author": "username",
        "text": "text",
        "created_at": "timestamp",
        "url": "permalink",
        "likes": "like_count",
    },
)
MAP_WAYS = Endpoint(
    "map",
    ("ways",),
    "elements",
    {"item_id": "id", "street": "tags.name", "highway": "tags.highway"},
)

POST_ENDPOINTS = (
    BLUESKY_SEARCH,
    REDDIT_LISTING,
    YOUTUBE_VIDEOS,
    NEWS_FEED,
    FACEBOOK_POSTS,
    INSTAGRAM_MEDIA,
    THREADS_POSTS,
)
COMMENT_ENDPOINTS = (
    BLUESKY_THREAD,
    REDDIT_COMMENTS,
    YOUTUBE_THREADS,
    YOUTUBE_REPLIES,
    INSTAGRAM_COMMENTS,
    THREADS_REPLIES,
)
ALL_ENDPOINTS = (*POST_ENDPOINTS, *COMMENT_ENDPOINTS, YOUTUBE_SEARCH, MAP_WAYS)
