"""Build street lists per municipality and parish from the postal registry and map data.

``lookups`` is the table of manual corrections. Its kinds are ``override`` (a postcode's correct
parish), ``addition`` (an extra street) and ``alias`` (the parish of a map area).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townwire.functions.addresses import normalize_parish, postal_key, street_name
from townwire.functions.text import fold_name
from townwire.operators.joins import add_optimizer_barrier, skew_join
from townwire.operators.keys import (
    aggregate_by,
    apply_overrides,
    union_all,
    union_distinct,
)
from townwire.operators.ordering import sort_rows
from townwire.operators.similarity import find_similar_names

PARISH_KEY = ("municipality", "parish")
STREET_KEY = (*PARISH_KEY, "street")
# Registry fields that make up a street name: type, preposition, title, preposition, name.
NAME_FIELDS = ("art_tipo", "pri_prep", "art_titulo", "seg_prep", "art_desig")


def _select_street_columns(streets: DataFrame) -> DataFrame:
    return streets.selectExpr(
        "municipality", "coalesce(parish, '') AS parish", "street"
    )


def _filter_municipality(df: DataFrame, municipality: str | None) -> DataFrame:
    return (
        df if municipality is None else df.filter(F.col("municipality") == municipality)
    )


def municipality_postcodes(
    postcode_list: DataFrame, municipality: str | None = None
) -> DataFrame:
    """Return the listed postcodes with normalized parish names, optionally for one municipality."""
    postcodes = _filter_municipality(postcode_list, municipality).filter(
        "municipality IS NOT NULL"
    )
    parish = normalize_parish("parish").alias("parish")
    return postcodes.filter("postcode IS NOT NULL").select(
        "municipality", "postcode", parish
    )


def postcode_lookup(
    postcode_list: DataFrame, lookups: DataFrame, municipality: str | None = None
) -> DataFrame:
    """Build the distinct postcode-to-parish lookup per municipality, with each row's ``origin``."""
    postcodes = municipality_postcodes(postcode_list, municipality).selectExpr(
        "*", "'list' AS origin"
    )
    overrides = (
        _filter_municipality(lookups, municipality)
        .filter("kind = 'override' AND postcode IS NOT NULL")
        .selectExpr("municipality", "postcode", "parish", "'override' AS origin")
    )
    return apply_overrides(
        postcodes, overrides, ["municipality", "postcode"]
    ).distinct()


def count_parishes(lookup: DataFrame) -> DataFrame:
    """Add ``n_parishes`` to a postcode lookup: more than one means the postcode is ambiguous."""
    # Lookup rows are distinct, so a window partition holds at most one municipality's parishes.
    postcode_window = Window.partitionBy("municipality", "postcode")
    return lookup.withColumn("n_parishes", F.count("*").over(postcode_window))


def aggregate_registry_by_postcode(registry: DataFrame, *fields: str) -> DataFrame:
    """Return ``postcode`` and the given fields for registry lines with a valid postcode.

    Duplicate lines are aggregated into one row with an ``n_lines`` count. Aggregation runs before
    string parsing because the registry repeats a street once per segment.
    """
    line_counts = registry.groupBy("cp4", "cp3", *fields).agg(
        F.expr("count(*) AS n_lines")
    )
    with_postcode = line_counts.select(
        postal_key("cp4", "cp3").alias("postcode"), *fields, "n_lines"
    )
    return add_optimizer_barrier(with_postcode).filter("postcode IS NOT NULL")


def usable_street_rows(registry: DataFrame) -> DataFrame:
    """Return the registry's ``(postcode, street)`` pairs where both values are present."""
    street = street_name(*NAME_FIELDS).alias("street")
    pairs = aggregate_registry_by_postcode(registry, *NAME_FIELDS).select(
        "postcode", street
    )
    return add_optimizer_barrier(pairs).filter("street <> ''")


def attach_parish(streets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join streets to the lookup on postcode, returning one row per matching parish."""
    return skew_join(
        streets, lookup.select("postcode", *PARISH_KEY), "postcode"
    ).select(*STREET_KEY)


def registry_streets(
    registry: DataFrame,
    postcode_list: DataFrame,
    lookups: DataFrame,
    municipality: str | None = None,
) -> DataFrame:
    """Return the distinct streets per parish from the registry and the manual additions."""
    lookup = postcode_lookup(postcode_list, lookups, municipality)
    with_parish = attach_parish(usable_street_rows(registry), lookup)
    additions = _filter_municipality(lookups, municipality).filter(
        "kind = 'addition' AND name IS NOT NULL"
    )
    return union_distinct(
        with_parish, additions.selectExpr(*PARISH_KEY, "name AS street")
    )


def map_street_names(ways: DataFrame) -> DataFrame:
    """Return the distinct road names per ``area`` in the map data, with occurrence counts."""
    return (
        ways.filter("street IS NOT NULL AND highway IS NOT NULL")
        .groupBy("municipality", F.expr("parent_key AS area"), "street")
        .agg(F.expr("count(*) AS n_items"), F.expr("max(run_id) AS last_run_id"))
    )


def _get_area_aliases(lookups: DataFrame) -> DataFrame:
    return lookups.filter("kind = 'alias'").selectExpr(
        "municipality", "name AS area", "parish"
    )


def flag_aliased_areas(map_streets: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``has_alias`` to map streets. Areas without an alias cannot be resolved to a parish."""
    aliased_areas = (
        _get_area_aliases(lookups)
        .selectExpr("municipality", "area", "true AS has_alias")
        .distinct()
    )
    return skew_join(
        map_streets, aliased_areas, ["municipality", "area"], "left"
    ).fillna(False, ["has_alias"])


def resolve_area_alias(map_streets: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join map streets to their area aliases, returning one row per matching parish."""
    return skew_join(
        map_streets, _get_area_aliases(lookups).distinct(), ["municipality", "area"]
    ).select(*STREET_KEY)


def deduplicate_street_names(base: DataFrame, map_streets: DataFrame) -> DataFrame:
    """Deduplicate both sources by parish and normalized name, keeping the spelling that sorts first.

    ``in_base`` and ``in_map`` flag which sources contain the street, and ``n_spellings`` counts its
    distinct spellings.
    """
    spellings = (
        union_all(
            _select_street_columns(base),
            _select_street_columns(map_streets),
            rank="origin",
        )
        .groupBy(*STREET_KEY)
        .agg(F.expr("min(origin) = 0 AS in_base"), F.expr("max(origin) = 1 AS in_map"))
    )
    return aggregate_by(
        spellings.withColumn("folded", fold_name("street")),
        [*PARISH_KEY, "folded"],
        F.expr("min(street) AS street"),
        F.expr("bool_or(in_base) AS in_base"),
        F.expr("bool_or(in_map) AS in_map"),
        F.expr("count(*) AS n_spellings"),
    ).drop("folded")


def sort_gazetteer(streets: DataFrame) -> DataFrame:
    """Sort streets by municipality, parish and name in code point order (see ``sort_rows``)."""
    return sort_rows(streets, STREET_KEY)


def streets_per_parish(streets: DataFrame) -> DataFrame:
    """Count distinct streets per parish, with a rollup total for each municipality."""
    parish_counts = (
        _select_street_columns(streets).distinct().groupBy(*PARISH_KEY).count()
    )
    grouped = parish_counts.withColumn("is_named", F.expr("parish <> ''")).groupingSets(
        [PARISH_KEY, ["municipality"]], *PARISH_KEY
    )
    return grouped.agg(
        F.expr("sum(count) AS n_streets"), F.expr("count_if(is_named) AS n_parishes")
    ).selectExpr(
        "municipality",
        "if(parish IS NULL, 'municipality', 'parish') AS level",
        "coalesce(parish, '') AS parish",
        "n_streets",
        "n_parishes",
    )


def gazetteer_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the row counts of each named parish before and after a merge."""
    combined = union_all(
        before.select(*PARISH_KEY), after.select(*PARISH_KEY), rank="moment"
    )
    return (
        combined.filter("parish <> ''")
        .groupBy(*PARISH_KEY)
        .agg(
            F.expr("count_if(moment = 0) AS n_before"),
            F.expr("count_if(moment = 1) AS n_after"),
        )
        .filter("n_after > 0")
        .selectExpr("*", "n_after - n_before AS growth")
    )


def postcodes_without_parish(registry: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return registry postcodes that match no named parish, with their most frequent locality."""
    top_locality_expr = (
        "min(if(localidade IS NULL, NULL, struct(-count, localidade))).localidade"
    )
    postcodes = (
        aggregate_registry_by_postcode(registry, "localidade")
        .groupBy("postcode", "localidade")
        .agg(F.expr("sum(n_lines) AS count"))
        .groupBy("postcode")
        .agg(
            F.expr("sum(count) AS n_lines"), F.expr(f"{top_locality_expr} AS locality")
        )
    )
    listed_postcodes = lookup.groupBy("postcode").agg(
        F.expr("bool_or(parish <> '') AS is_placed")
    )
    reason_expr = "if(is_placed IS NULL, 'unlisted', 'blank_parish') AS reason"
    return (
        postcodes.join(listed_postcodes, "postcode", "left")
        .filter("is_placed IS NOT TRUE")
        .selectExpr("postcode", reason_expr, "n_lines", "locality")
    )


def spelling_variants(streets: DataFrame) -> DataFrame:
    """Return spellings that share a normalized name within a parish, and the one a merge keeps."""
    name_keys = [*PARISH_KEY, "folded"]
    spellings = (
        _select_street_columns(streets)
        .groupBy(*STREET_KEY)
        .agg(F.expr("count(*) AS n_lines"))
    )
    spellings = spellings.withColumn("folded", fold_name("street"))
    variant_groups = (
        spellings.groupBy(*name_keys)
        .agg(F.expr("min(street) AS kept"), F.expr("count(*) AS n_spellings"))
        .filter("n_spellings > 1")
    )
    return skew_join(spellings, variant_groups, name_keys).select(
        *STREET_KEY, "folded", "kept", "n_lines"
    )


def similar_street_names(streets: DataFrame) -> DataFrame:
    """Find likely typos: normalized names in the same parish with an edit distance of 1 or 2."""
    return find_similar_names(
        _select_street_columns(streets).withColumn("name", fold_name("street")),
        PARISH_KEY,
    )
