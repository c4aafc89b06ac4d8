"""Jobs that build the street gazetteer and merge map data into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.models import parishes
from townwire.operators import gazetteer
from townwire.operators.ordering import number_sorted
from townwire.plans.ingest import StagedPages
from townwire.schemas import GAZETTEER, PARISH_LOOKUPS, STREET_ROW, empty_table
from townwire.session import checkpoint
from townwire.sources.endpoints import MAP_WAYS
from townwire.sources.files import (
    read_csv_table,
    read_postal_registry,
    read_postcode_list,
    write_csv_snapshot,
)
from townwire.sources.formats import BYTE_ORDER_MARK, SEMICOLON_BOM
from townwire.sources.store import Store, Table, resolve_current_paths, infer_table

STREETS = Table("streets", GAZETTEER, SEMICOLON_BOM)
# CSV headers of the two-column street list exported for a single municipality.
STREET_LIST_HEADERS = {"street": "Nome da rua", "parish": "Freguesia"}


def _with_sort_number(sorted_streets: DataFrame) -> DataFrame:
    return number_sorted(sorted_streets, "municipality", "sort_no")


def build_gazetteer(
    spark: SparkSession,
    registry: DataFrame | str,
    postcode_list: DataFrame | str,
    output: str,
    lookups: DataFrame | None = None,
    municipality: str | None = None,
) -> DataFrame:
    """Write the sorted streets and the ``streets_per_parish`` table for one or all municipalities.

    ``registry`` and ``postcode_list`` are DataFrames or paths to the published files.
    Returns the streets with ``sort_no``, their position within the municipality.
    """
    if not isinstance(registry, DataFrame):
        registry = read_postal_registry(spark, registry)
    if not isinstance(postcode_list, DataFrame):
        postcode_list = read_postcode_list(spark, postcode_list)
    if lookups is None:
        lookups = empty_table(spark, PARISH_LOOKUPS)
    store = Store(spark, output)
    registry_streets = gazetteer.registry_streets(
        registry, postcode_list, lookups, municipality
    )
    streets = gazetteer.sort_gazetteer(registry_streets)
    counts = gazetteer.streets_per_parish(streets)
    store.commit(
        STREETS.replace(streets),
        infer_table(counts, "streets_per_parish").replace(counts),
    )
    return _with_sort_number(streets)


def read_gazetteer(
    spark: SparkSession, location: str, municipality: str | None = None
) -> DataFrame:
    """Read a gazetteer CSV, such as the ``<output>/streets`` written by the build or merge job.

    A two-column street list has no municipality column, so it requires ``municipality``. Any other
    header raises ``ValueError``.
    """
    if not (paths := resolve_current_paths(spark, location)):
        raise FileNotFoundError(f"There is no gazetteer at {location}")
    first_line = spark.read.text(paths).first()
    header = first_line and first_line.value.removeprefix(BYTE_ORDER_MARK).split(";")
    if header == list(STREET_LIST_HEADERS.values()):
        if municipality is None:
            raise ValueError(
                f"Name the municipality whose street list is at {location}"
            )
        return read_street_list(spark, location, municipality).fillna("")
    if header not in (None, list(GAZETTEER)):
        raise ValueError(
            f"The header of {location} is not that of a gazetteer: {header}"
        )
    return STREETS.format.read(spark, paths, STREETS.schema).fillna("")


def write_street_list(streets: DataFrame, municipality: str, location: str) -> None:
    """Export one municipality's streets as a sorted two-column list."""
    municipality_streets = streets.filter(
        F.col("municipality") == municipality
    ).orderBy("parish", "street")
    street_list = municipality_streets.select(*STREET_LIST_HEADERS).withColumnsRenamed(
        STREET_LIST_HEADERS
    )
    write_csv_snapshot(street_list, location, SEMICOLON_BOM)


def read_street_list(
    spark: SparkSession, location: str, municipality: str
) -> DataFrame:
    """Read a two-column street list as the gazetteer for one municipality."""
    street_list = read_csv_table(spark, location, STREET_ROW, SEMICOLON_BOM)
    return street_list.select(F.lit(municipality).alias("municipality"), *STREET_ROW)


def merge_gazetteer(
    base: DataFrame | str,
    pages: DataFrame,
    lookups: DataFrame,
    output: str,
    accumulate: bool = True,
    municipality: str | None = None,
) -> DataFrame:
    """Merge streets from landed map pages into a gazetteer, deduplicating spelling variants.

    ``base`` is a DataFrame, or a path that is passed to ``read_gazetteer`` with ``municipality``.
    With ``accumulate``, an existing gazetteer in ``output`` is used instead of ``base``. The job
    also writes the ``growth`` and ``quarantine`` tables. Returns the streets with ``sort_no`` and
    the columns from ``deduplicate_street_names``.
    """
    store = Store(pages.sparkSession, output)
    if accumulate and store.has(STREETS):
        base = f"{output}/{STREETS.name}"
    if not isinstance(base, DataFrame):
        base = read_gazetteer(store.spark, base, municipality)
    staged_pages = StagedPages(pages, MAP_WAYS)
    street_names = gazetteer.map_street_names(staged_pages.items(MAP_WAYS))
    merged = gazetteer.deduplicate_street_names(
        base, gazetteer.resolve_area_alias(street_names, lookups)
    )
    streets = gazetteer.sort_gazetteer(merged)
    growth = gazetteer.gazetteer_growth(base, streets)
    store.commit(
        STREETS.replace(streets),
        infer_table(growth, "growth").replace(growth),
        *staged_pages.quarantine(store),
    )
    return _with_sort_number(streets)


def build_and_merge_gazetteer(
    registry: DataFrame | str,
    postcode_list: DataFrame | str,
    pages: DataFrame,
    lookups: DataFrame,
    output: str,
) -> DataFrame:
    """Build the gazetteer in ``<output>/built``, then merge in map data under ``<output>/merged``.

    If the merge fails, resume by running ``merge_gazetteer`` on ``<output>/built/streets``.
    """
    build_gazetteer(
        pages.sparkSession, registry, postcode_list, f"{output}/built", lookups
    )
    base = f"{output}/built/{STREETS.name}"
    return merge_gazetteer(base, pages, lookups, f"{output}/merged", accumulate=False)


def suggest_missing_parishes(
    registry: DataFrame, lookup: DataFrame, output: str
) -> DataFrame:
    """Write the parish ``suggestions`` and ``accuracy`` tables, and return the suggestions."""
    suggestions = checkpoint(parishes.suggest_parishes(registry, lookup))
    accuracy = parishes.suggestion_accuracy(suggestions)
    Store(registry.sparkSession, output).commit(
        infer_table(suggestions, "suggestions").replace(suggestions),
        infer_table(accuracy, "accuracy").replace(accuracy),
    )
    return suggestions
