"""Audit the gazetteer's manual corrections for unused and missing entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.addresses import postal_key, street_name
from townwire.functions.text import fold_name
from townwire.operators import gazetteer
from townwire.operators.gazetteer import NAME_FIELDS, STREET_KEY
from townwire.operators.joins import add_optimizer_barrier, skew_join


def dropped_registry_lines(registry: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return registry lines excluded from the gazetteer, with the first applicable ``reason``.

    The reasons are ``bad_postcode``, ``no_street`` and ``unlisted_postcode``. Excluded lines that
    have a street name are candidates for manual addition.
    """
    lines = registry.select(
        "line_no",
        postal_key("cp4", "cp3").alias("postcode"),
        street_name(*NAME_FIELDS).alias("street"),
    )
    listed_postcodes = lookup.selectExpr("postcode", "true AS is_listed").distinct()
    reason_expr = """
        CASE WHEN postcode IS NULL THEN 'bad_postcode'
             WHEN street = '' THEN 'no_street'
             WHEN is_listed IS NULL THEN 'unlisted_postcode' END AS reason"""
    classified = skew_join(
        add_optimizer_barrier(lines), listed_postcodes, "postcode", "left"
    ).selectExpr(*lines.columns, reason_expr)
    return classified.filter("reason IS NOT NULL")


def audit_overrides(
    lookups: DataFrame, postcode_list: DataFrame, registry: DataFrame
) -> DataFrame:
    """Classify each override's ``effect`` against the current version of the source data.

    The effect is ``unused`` if the registry lacks the postcode, ``redundant`` if the postcode list
    already agrees, ``fills_gap`` if the list has no parish, and ``corrects`` if it has another one.
    """
    join_keys = ["municipality", "postcode"]
    listed_parishes = (
        gazetteer.municipality_postcodes(postcode_list)
        .groupBy(*join_keys)
        .agg(F.expr("min(parish) AS lowest"), F.expr("max(parish) AS highest"))
    )
    registry_postcodes = gazetteer.aggregate_registry_by_postcode(registry)
    line_counts = registry_postcodes.groupBy("postcode").agg(
        F.expr("sum(n_lines) AS n_lines")
    )
    effect_expr = """
        CASE WHEN n_lines IS NULL THEN 'unused'
             WHEN lowest = parish AND highest = parish THEN 'redundant'
             WHEN highest <> '' THEN 'corrects'
             ELSE 'fills_gap' END AS effect"""
    joined = skew_join(
        lookups.filter("kind = 'override'"), listed_parishes, join_keys, "left"
    )
    return skew_join(joined, line_counts, "postcode", "left").selectExpr(
        "line_no", *join_keys, "parish", effect_expr, "coalesce(n_lines, 0) AS n_lines"
    )


def suggest_area_aliases(
    map_streets: DataFrame, lookups: DataFrame, streets: DataFrame
) -> DataFrame:
    """Suggest the parish with the most matching streets for each map area without an alias.

    ``n_streets`` counts the area's normalized street names, and ``n_shared`` those that match the
    suggested parish. Names found in multiple parishes, or in none, do not count as matches.
    """
    area_keys = ["municipality", "area"]
    unaliased = gazetteer.flag_aliased_areas(map_streets, lookups).filter(
        "NOT has_alias"
    )
    area_streets = unaliased.select(
        *area_keys, fold_name("street").alias("street")
    ).distinct()
    parish_lookup = (
        streets.filter("parish <> ''")
        .select(*STREET_KEY)
        .withColumn("street", fold_name("street"))
        .groupBy("municipality", "street")
        .agg(F.expr("if(min(parish) = max(parish), min(parish), NULL) AS parish"))
    )
    return (
        skew_join(area_streets, parish_lookup, ["municipality", "street"], "left")
        .groupBy(*area_keys, "parish")
        .count()
        .groupBy(*area_keys)
        .agg(
            F.expr("sum(count) AS n_streets"),
            F.expr(
                "min(if(parish IS NULL, NULL, struct(-count AS rank, parish))) AS best"
            ),
        )
        .selectExpr(
            *area_keys,
            "n_streets",
            "best.parish",
            "coalesce(-best.rank, 0) AS n_shared"
        )
    )
