"""Data quality checks for the collectors: rejected pages, unfinished crawls and schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.operators.joins import skew_join
from townwire.operators.keys import keep_first
from townwire.operators.ordering import top_rows
from townwire.session import checkpoint
from townwire.sources import landing, payloads
from townwire.sources.endpoints import ALL_ENDPOINTS, NEWS_FEED
from townwire.sources.landing import CRAWL_KEY, REQUEST_KEY

# Number of top items to keep per listing, keyed by (source, kind).
LISTING_LIMITS = {
    ("reddit", "hot"): 500,
    ("reddit", "controversial"): 1000,
    ("bluesky", "search"): 500,
}


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the full rows of failed or superseded pages, with ``reason`` and ``recovered``.

    Payloads are dropped after validation and joined back only for the rejected pages.
    """
    fetch_statuses = checkpoint(
        landing.parse_payloads(pages).select("fetch_id", *REQUEST_KEY, "fault")
    )
    # Only a request fetched more than once can have both a rejected and an accepted page.
    repeated_requests = (
        fetch_statuses.groupBy(*REQUEST_KEY)
        .agg(
            F.expr("min(if(fault IS NULL, fetch_id, NULL)) AS best"),
            F.expr("min(fetch_id) < max(fetch_id) AS was_repeated"),
        )
        .filter("was_repeated")
    )
    rejection_reasons = checkpoint(
        skew_join(fetch_statuses, repeated_requests, REQUEST_KEY, "left")
        .filter("fault IS NOT NULL OR fetch_id > best")
        .selectExpr(
            "fetch_id",
            "coalesce(fault, 'superseded') AS reason",
            "best IS NOT NULL AS recovered",
        )
        .distinct()
    )
    rejected = skew_join(pages, rejection_reasons, "fetch_id", measure=True)
    return keep_first(rejected, "fetch_id", ["landed_at"])


def find_unfinished_crawls(pages: DataFrame) -> DataFrame:
    """Return unfinished crawls (``nothing``, ``gap`` or ``cut_short``) with their resume page."""
    # The first missing page is page 1 or follows an accepted page. Each successful fetch therefore
    # also emits the next page number, and an aggregation finds the lowest with no successful fetch.
    page_numbers_expr = "explode(if(fault IS NULL, array(page_no, try_add(page_no, 1)), array(page_no)))"
    candidate_pages = landing.parse_payloads(pages).selectExpr(
        "*", f"{page_numbers_expr} AS number"
    )
    successful_fetch_expr = "if(fault IS NULL AND number = page_no, fetch_id, NULL)"
    failed_fetch = F.expr("if(fault IS NULL, NULL, fetch_id) AS failed_fetch")
    requests = candidate_pages.groupBy(*CRAWL_KEY, "number", failed_fetch).agg(
        F.expr(f"count({successful_fetch_expr}) > 0 AS is_accepted"),
        F.expr(f"min_by(has_cursor, {successful_fetch_expr}) AS has_cursor"),
    )
    first_missing_expr = (
        "min(if(is_accepted OR number < 1 OR failed_fetch IS NOT NULL, NULL, number))"
    )
    crawls = requests.groupBy(*CRAWL_KEY).agg(
        F.expr(
            f"if(bool_or(is_accepted AND number = 1), {first_missing_expr}, 1) AS resume_page"
        ),
        F.expr("max(if(is_accepted, number, NULL)) AS last_page"),
        F.expr("max_by(has_cursor, if(is_accepted, number, NULL)) AS has_more"),
        F.expr("count_if(is_accepted) AS n_accepted"),
        F.expr("count(failed_fetch) AS n_failed"),
    )
    problem_expr = """
        CASE WHEN n_accepted = 0 THEN 'nothing'
             WHEN last_page > resume_page THEN 'gap'
             WHEN has_more THEN 'cut_short' END AS problem"""
    classified = crawls.selectExpr(
        *CRAWL_KEY, problem_expr, "resume_page", "n_accepted", "n_failed"
    )
    return classified.filter("problem IS NOT NULL")


def top_per_listing(
    items: DataFrame, limits: Mapping[tuple[str, str], int] = LISTING_LIMITS
) -> DataFrame:
    """Return the top items of each listing, with their rank in the source as ``item_no``."""
    limit = F.coalesce(
        *(
            F.when((F.col("source") == source) & (F.col("kind") == kind), max_items)
            for (source, kind), max_items in limits.items()
        )
    )
    ranked = top_rows(
        items, CRAWL_KEY, ["fetch_id", "pos"], max(limits.values()), "item_no"
    )
    return ranked.filter(F.col("item_no") <= limit)


def profile_payload_fields(pages: DataFrame) -> DataFrame:
    """Count how often each top-level item field is present or null, per JSON endpoint and run.

    Each field is reported for every run of its endpoint, so a removed field shows zero counts.
    """
    endpoint_keys = ["source", "kind"]
    run_keys = ["source", "kind", "run_id"]
    when_clauses = " ".join(
        f"WHEN {endpoint.condition} THEN "
        + payloads.json_value("json", endpoint.items_at, "array<map<string, variant>>")
        for endpoint in ALL_ENDPOINTS
        if endpoint is not NEWS_FEED
    )
    null_flags_expr = f"""
        transform(CASE WHEN fault IS NOT NULL THEN NULL {when_clauses} END,
                  item -> transform_values(item, (key, value) -> is_variant_null(value)))"""
    parsed = landing.parse_payloads(
        pages.filter(F.col("source") != NEWS_FEED.source), feeds=False
    )
    parsed = parsed.selectExpr(
        "fetch_id", *REQUEST_KEY, "fault", f"{null_flags_expr} AS shapes"
    )
    counts = checkpoint(
        landing.deduplicate_requests(parsed)
        .selectExpr(*run_keys, "explode(shapes) AS shape")
        .selectExpr(*run_keys, "posexplode_outer(shape) AS (place, field, is_null)")
        .groupBy(*run_keys, "field")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS n_first"),
            F.expr("count(*) AS n_present"),
            F.expr("count_if(is_null) AS n_null"),
        )
    )
    run_totals = counts.groupBy(*run_keys).agg(F.expr("sum(n_first) AS n_items"))
    fields = counts.select(*endpoint_keys, "field").dropna().distinct()
    return (
        skew_join(fields, run_totals, endpoint_keys)
        .join(counts, [*run_keys, "field"], "left")
        .select(*run_keys, "field", "n_items", "n_present", "n_null")
        .fillna(0)
    )
