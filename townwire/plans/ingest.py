"""Components shared by all ingest jobs: page staging, the quarantine table and the job result.

Every job writes its outputs to one ``Store`` and publishes its archive, exports and state in a
single atomic commit. A failed job leaves no partial output, and reruns are idempotent.
"""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.dates import utc_day
from townwire.operators.joins import skew_join
from townwire.operators.keys import drop_empty_keys, union_all
from townwire.operators.nesting import Posts, to_post_schema
from townwire.schemas import LANDED_PAGES, POST, conform_to_schema, empty_table
from townwire.session import stage
from townwire.sources import landing
from townwire.sources.endpoints import Endpoint
from townwire.sources.formats import JSON_LINES
from townwire.sources.store import Change, Store, Table

ARCHIVE = Table("archive", POST, JSON_LINES)
# ``pos`` is null for a whole page. For a single item, ``payload`` holds its fields as JSON.
QUARANTINE = Table(
    "quarantine",
    {
        **{
            name: data_type
            for name, data_type in LANDED_PAGES.items()
            if name != "landed_at"
        },
        "pos": "int",
        "reason": "string",
    },
)
# The items added by each daily ingest, with their comment counts as of the end of that day.
ARRIVALS = Table(
    "arrivals",
    {
        **{
            name: POST[name]
            for name in ("fetch_id", "pos", "source", "run_id", "platform_id")
        },
        "added_on": "date",
        "first_comments": "bigint",
    },
)
_MALFORMED_POS = -1


class StagedPages:
    """One source's landed pages, parsed once and staged for reuse by all steps of a job.

    The staged Parquet files are partitioned by endpoint, so each step reads only what it needs.

    If ``day`` is given, only pages that landed by the end of that day are included. Deduplication
    then keeps each request's valid page from the earliest landing day, so later arrivals cannot
    supersede a page that an earlier day already processed.
    """

    def __init__(self, pages: DataFrame, *endpoints: Endpoint, day: date | None = None):
        source_pages = pages.filter(
            F.col("source").isin(*{endpoint.source for endpoint in endpoints})
        )
        priority_cols = {} if day is None else {"landed_on": utc_day("landed_at")}
        source_pages = landing.filter_landed_as_of(source_pages, day).withColumns(
            priority_cols
        )
        parsed = landing.parse_pages(source_pages, endpoints, keep=list(priority_cols))
        deduplicated = landing.deduplicate_requests(parsed, list(priority_cols)).drop(
            *priority_cols
        )
        when_clauses = (
            f"WHEN {endpoint.condition} THEN {index}"
            for index, endpoint in enumerate(endpoints)
        )
        partition_expr = f"CASE WHEN fault IS NOT NULL THEN {_MALFORMED_POS} {' '.join(when_clauses)} END AS shelf"
        self._endpoints, self._day = endpoints, day
        self._settled = stage(deduplicated.selectExpr("*", partition_expr), "shelf")

    def _shelf(self, partition_value: int) -> DataFrame:
        return self._settled.filter(f"shelf = {partition_value}").drop("shelf")

    def pages(self, endpoint: Endpoint) -> DataFrame:
        return landing.filter_valid_pages(self._shelf(self._endpoints.index(endpoint)))

    def items(self, endpoint: Endpoint) -> DataFrame:
        return landing.unnest_items(self.pages(endpoint))

    def sightings(self, endpoint: Endpoint) -> DataFrame:
        return drop_empty_keys(self.items(endpoint), "item_id")

    def quarantine(
        self, store: Store, invalid_items: DataFrame | None = None
    ) -> list[Change]:
        """Return the changes that append invalid pages and ``invalid_items`` to ``QUARANTINE``.

        ``invalid_items`` must have a ``reason`` column. Rows already quarantined are skipped.
        """
        rejected = self._shelf(_MALFORMED_POS).withColumnRenamed("fault", "reason")
        if invalid_items is not None:
            rejected = union_all(
                rejected, invalid_items.selectExpr("*", "to_json(struct(*)) AS payload")
            )
        rejected = conform_to_schema(rejected, QUARANTINE.schema)
        if store.has(QUARANTINE):
            join_keys = ["fetch_id", "pos"]
            quarantined_keys = store.read(QUARANTINE).select(*join_keys)
            rejected = skew_join(
                rejected, quarantined_keys, join_keys, "left_anti", nulls_match=True
            )
        return [] if rejected.isEmpty() else [QUARANTINE.append(rejected)]

    def note_arrivals(self, added_records: DataFrame) -> list[Change]:
        """Return the changes that append a daily ingest's new records to ``ARRIVALS``."""
        if self._day is None:
            return []
        arrival_cols = {
            "added_on": F.lit(self._day),
            "first_comments": F.col("n_comments"),
        }
        return [ARRIVALS.append(added_records.withColumns(arrival_cols))]


@dataclass(frozen=True)
class IngestResult:
    """The rows that existed before a job, the rows it added and the resulting archive.

    A job that stores its archive's keys separately passes them as ``existing``, ``added_keys`` and
    ``archive_keys``, because they are much cheaper to count.
    """

    existing: DataFrame
    added: Posts
    archive: Posts
    added_keys: DataFrame | None = field(default=None, kw_only=True)
    archive_keys: DataFrame | None = field(default=None, kw_only=True)


def ingest_counts(result: IngestResult) -> DataFrame:
    """Return one row with the ``existing``, ``added`` and ``accumulated`` post counts."""
    added = result.added.records if result.added_keys is None else result.added_keys
    accumulated = (
        result.archive.records if result.archive_keys is None else result.archive_keys
    )
    tables = dict(existing=result.existing, added=added, accumulated=accumulated)
    tagged = union_all(*(df.select() for df in tables.values()), rank="origin")
    count_exprs = (
        f"count_if(origin = {index}) AS {name}" for index, name in enumerate(tables)
    )
    return tagged.selectExpr(*count_exprs)


def load_initial_records(
    store: Store, archive: DataFrame | None, dataset: str
) -> DataFrame:
    """Return a dataset's records from an archive that predates the store, in the ``POST`` schema."""
    if archive is None:
        return empty_table(store.spark, POST)
    return to_post_schema(archive.filter(F.col("dataset") == dataset))


def extend(
    store: Store, table: Table, initial_rows: DataFrame, new_rows: DataFrame
) -> Change:
    """Append ``new_rows`` to a table, including ``initial_rows`` in the table's first commit."""
    return table.append(
        new_rows if store.has(table) else union_all(initial_rows, new_rows)
    )
