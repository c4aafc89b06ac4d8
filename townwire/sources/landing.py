"""Parse landed responses, deduplicate them and explode them into items.

A *crawl* paginates one endpoint for one subject in one run, and a *request* is one page number of
a crawl. Retries and redelivery create duplicates, so only the first of a request's *valid* pages
(status 200, well formed, no error) is *accepted*. *Items* are the elements of accepted pages, and
a *sighting* is an item that is a post with an id.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.records import list_length
from townwire.operators.keys import keep_first, drop_empty_keys
from townwire.operators.ordering import with_prefix_sum
from townwire.sources import payloads
from townwire.sources.endpoints import NEWS_FEED, POST_ENDPOINTS, Endpoint

CRAWL_KEY = ("run_id", "municipality", "source", "kind", "parent_key")
REQUEST_KEY = (*CRAWL_KEY, "page_no")
ARRIVAL_ORDER = ("run_id", "fetch_id", "pos")
# Joins an item to its child pages, after their ``parent_key`` is renamed to ``item_id``.
PARENT_JOIN_KEY = ("item_id", "run_id", "municipality")


def latest_run_first() -> list[Column | str]:
    """Return the sort keys that put a post's latest version first."""
    return [F.expr("-run_id"), "fetch_id", "pos"]


def filter_by_endpoints(pages: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Filter pages to the given endpoints. The predicate is pushed down to the scan."""
    return pages.filter(" OR ".join(endpoint.condition for endpoint in endpoints))


def filter_landed_as_of(pages: DataFrame, day: date | None) -> DataFrame:
    """Keep pages landed by the end of ``day`` (UTC), or all if None. Uses predicate pushdown."""
    if day is None:
        return pages
    return pages.filter(f"landed_at < TIMESTAMP '{day + timedelta(1)} 00:00:00Z'")


def parse_payloads(pages: DataFrame, feeds: bool = True) -> DataFrame:
    """Add the parsed ``json`` or ``feed``, ``has_cursor`` and ``fault`` (null for valid pages).

    ``feeds=False`` omits the XML parser from the plan, for pages known to contain no news feeds.
    """
    is_feed = f"source = '{NEWS_FEED.source}'"
    json = payloads.json_document("payload")
    parsed = {
        "json": F.expr(f"CASE WHEN status = 200 AND NOT {is_feed} THEN {json} END")
    }
    well_formed = "envelope IS NOT NULL"
    if feeds:
        roots = payloads.feed_roots(F.col("payload"))
        parsed["feed"] = F.when(F.expr(f"status = 200 AND {is_feed}"), roots)
        well_formed += " OR array_size(feed) <=> 1"
    fault_sql = f"""
        CASE WHEN status IS NULL THEN 'no_response'
             WHEN status <> 200 THEN 'http_error'
             WHEN NOT ({well_formed}) THEN 'malformed'
             WHEN envelope.error IS NOT NULL THEN 'api_error' END"""
    has_cursor = payloads.has_next_page("envelope")
    return (
        pages.withColumns(parsed)
        .selectExpr("*", f"{payloads.json_envelope('json')} AS envelope")
        .selectExpr(
            "* EXCEPT (envelope)",
            f"{fault_sql} AS fault",
            f"{has_cursor} AS has_cursor",
        )
    )


def parse_pages(
    pages: DataFrame,
    endpoints: Sequence[Endpoint],
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``fault`` and ``items``, an array of structs with the given columns (all by default).

    Each payload is parsed once, and only the requested columns are extracted. ``payload`` is kept
    for invalid pages only, so most of the raw data is never shuffled. ``keep`` lists additional
    page columns to pass through.
    """
    if columns is None:
        columns = list(
            dict.fromkeys(name for endpoint in endpoints for name in endpoint.fields)
        )
    parsed = parse_payloads(pages, feeds=NEWS_FEED in endpoints)
    if NEWS_FEED in endpoints:
        parsed = parsed.withColumn("feed", payloads.feed_items(F.col("feed")))

    def build_when(endpoint: Endpoint) -> str:
        dtype = f"array<{endpoint.item_type(columns)}>"
        json_items = payloads.json_value("json", endpoint.items_at, dtype)
        raw_items = "feed" if endpoint is NEWS_FEED else json_items
        flat_item = endpoint.flat_item("item", columns)
        return f"WHEN {endpoint.condition} THEN transform({raw_items}, item -> {flat_item})"

    return parsed.selectExpr(
        "fetch_id",
        *REQUEST_KEY,
        *keep,
        "fetched_at",
        "status",
        "fault",
        "if(fault IS NULL, NULL, payload) AS payload",
        f"CASE WHEN fault IS NOT NULL THEN NULL {' '.join(map(build_when, endpoints))} END AS items",
    )


def deduplicate_requests(parsed: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Keep the accepted page for each request and one copy of each invalid page.

    The accepted page is the first valid one when sorted by ``order_by``, then ``fetch_id``.
    """
    keyed = parsed.selectExpr("*", "if(fault IS NULL, NULL, fetch_id) AS _failed_fetch")
    deduplicated = keep_first(
        keyed, [*REQUEST_KEY, "_failed_fetch"], [*order_by, "fetch_id"]
    )
    return deduplicated.drop("_failed_fetch")


def filter_valid_pages(parsed: DataFrame) -> DataFrame:
    """Keep valid parsed pages and drop the diagnostic columns."""
    return parsed.filter("fault IS NULL").drop("status", "fault", "payload")


def accepted_pages(
    pages: DataFrame,
    endpoints: Sequence[Endpoint],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the endpoints' accepted pages with their ``items`` arrays, including empty pages."""
    parsed = parse_pages(filter_by_endpoints(pages, endpoints), endpoints, columns)
    return filter_valid_pages(deduplicate_requests(parsed.drop("status", "payload")))


def unnest_items(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per item, with the page columns and a 0-based ``pos``."""
    # Plain posexplode makes Spark infer a filter on the array, which parses each page twice.
    exploded = pages.selectExpr(
        "* EXCEPT (items)", "posexplode_outer(items) AS (pos, _item)"
    )
    return exploded.filter("pos IS NOT NULL").selectExpr("* EXCEPT (_item)", "_item.*")


def number_items(
    pages: DataFrame, group_by: Sequence[str], output_col: str
) -> DataFrame:
    """Explode pages and number each group's items from 1 in arrival order.

    A group must not span runs. Offsets come from per-page counts, which avoids sorting the items.
    """
    with_offsets = with_prefix_sum(
        pages, group_by, "fetch_id", list_length("items"), output_col
    )
    return unnest_items(with_offsets).withColumn(
        output_col, F.expr(f"{output_col} + pos + 1")
    )


def unnest_pages(
    pages: DataFrame,
    endpoints: Sequence[Endpoint],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per item in the endpoints' accepted pages."""
    return unnest_items(accepted_pages(pages, endpoints, columns))


def sightings(
    pages: DataFrame,
    columns: Sequence[str] = (),
    endpoints: Sequence[Endpoint] = POST_ENDPOINTS,
) -> DataFrame:
    """Return every occurrence of a post with a non-empty ``item_id``, plus the given columns."""
    return drop_empty_keys(
        unnest_pages(pages, endpoints, ["item_id", *columns]), "item_id"
    )
