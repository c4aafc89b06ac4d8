"""Queries that build, validate and use the street gazetteer."""

from pyspark.sql import DataFrame, SparkSession

from townwire.operators import corrections, gazetteer, mentions
from townwire.operators.gazetteer import STREET_KEY
from townwire.plans import gazetteer as gazetteer_job
from townwire.session import work_folder
from townwire.sources import landing
from townwire.sources.endpoints import MAP_WAYS
from townwire.sources.tables import read_table, read_tables


def _load_postcode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "postcode_parishes", "parish_lookups")
    return gazetteer.postcode_lookup(*tables)


def _load_map_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "landed_pages")
    ways = landing.unnest_pages(pages, [MAP_WAYS], ["street", "highway"])
    return gazetteer.map_street_names(ways)


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each municipality's sorted streets from the postal registry and manual corrections."""
    *source_tables, lookups = read_tables(
        spark, data_dir, "postal_registry", "postcode_parishes", "parish_lookups"
    )
    return gazetteer_job.build_gazetteer(
        spark, *source_tables, work_folder(spark, "gazetteer"), lookups
    )


def merge_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge map streets into the stored gazetteer, deduplicating spelling variants."""
    tables = read_tables(
        spark, data_dir, "stored_streets", "landed_pages", "parish_lookups"
    )
    merged = gazetteer_job.merge_gazetteer(*tables, work_folder(spark, "gazetteer"))
    return merged.select(*STREET_KEY, "sort_no")


def build_and_merge_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gazetteer from registry and map data, flagging each street's sources."""
    tables = read_tables(
        spark,
        data_dir,
        "postal_registry",
        "postcode_parishes",
        "landed_pages",
        "parish_lookups",
    )
    merged = gazetteer_job.build_and_merge_gazetteer(
        *tables, work_folder(spark, "gazetteer")
    )
    return merged.select(*STREET_KEY, "in_base", "in_map", "n_spellings")


def gazetteer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how merging the map data would change each parish's street count."""
    stored_streets, lookups = read_tables(
        spark, data_dir, "stored_streets", "parish_lookups"
    )
    map_streets = gazetteer.resolve_area_alias(
        _load_map_street_names(spark, data_dir), lookups
    )
    return gazetteer.gazetteer_growth(
        stored_streets, gazetteer.deduplicate_street_names(stored_streets, map_streets)
    )


def map_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street names in each map area and whether the area has a parish alias."""
    lookups = read_table(spark, data_dir, "parish_lookups")
    return gazetteer.flag_aliased_areas(
        _load_map_street_names(spark, data_dir), lookups
    )


def postcode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's postcode-to-parish lookup with manual overrides applied."""
    return gazetteer.count_parishes(_load_postcode_lookup(spark, data_dir))


def postcodes_without_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postcodes that have no parish and need manual correction."""
    registry = read_table(spark, data_dir, "postal_registry")
    return gazetteer.postcodes_without_parish(
        registry, _load_postcode_lookup(spark, data_dir)
    )


def dropped_registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows dropped by the gazetteer build, with the reason for each."""
    registry = read_table(spark, data_dir, "postal_registry")
    return corrections.dropped_registry_lines(
        registry, _load_postcode_lookup(spark, data_dir)
    )


def suggest_missing_parishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suggested parish for every postcode, along with its known parish, if any."""
    registry = read_table(spark, data_dir, "postal_registry")
    output_dir = work_folder(spark, "parish-suggestions")
    return gazetteer_job.suggest_missing_parishes(
        registry, _load_postcode_lookup(spark, data_dir), output_dir
    )


def audit_postcode_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each manual override's effect so that unused or redundant ones can be removed."""
    tables = read_tables(
        spark, data_dir, "parish_lookups", "postcode_parishes", "postal_registry"
    )
    return corrections.audit_overrides(*tables)


def suggest_area_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely parish for each map area that has no parish alias."""
    lookups, streets = read_tables(spark, data_dir, "parish_lookups", "stored_streets")
    return corrections.suggest_area_aliases(
        _load_map_street_names(spark, data_dir), lookups, streets
    )


def streets_per_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streets in the stored gazetteer per parish and per municipality."""
    return gazetteer.streets_per_parish(read_table(spark, data_dir, "stored_streets"))


def street_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored street names that differ only in case, accents or surrounding whitespace."""
    return gazetteer.spelling_variants(read_table(spark, data_dir, "stored_streets"))


def similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate stored street names within a parish that are likely typos."""
    return gazetteer.similar_street_names(read_table(spark, data_dir, "stored_streets"))


def street_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived post to the streets it mentions within its municipality."""
    return mentions.street_mentions(
        *read_tables(spark, data_dir, "post_archive", "stored_streets")
    )


def parish_weekly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that mention each parish's streets, by week."""
    posts, streets = read_tables(spark, data_dir, "post_archive", "stored_streets")
    return mentions.parish_weekly_mentions(posts, streets)
