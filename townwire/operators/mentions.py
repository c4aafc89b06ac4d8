"""Link posts to the streets, parishes and municipalities they mention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.dates import parse_created_at, utc_day
from townwire.operators.phrases import find_phrases, phrase_key

SEARCHED_FIELDS = ("title", "text")


def _street_phrases(streets: DataFrame) -> DataFrame:
    """Return the distinct street phrase keys per municipality, with the parish if unambiguous."""
    phrases = streets.select(
        "municipality",
        phrase_key("street").alias("phrase"),
        F.expr("nullif(parish, '') AS parish"),
    )
    return (
        phrases.distinct()
        .groupBy("municipality", "phrase")
        .agg(
            F.expr("count(parish) AS n_parishes"),
            F.expr("if(count(parish) = 1, max(parish), NULL) AS parish"),
        )
    )


def street_mentions(
    posts: DataFrame, streets: DataFrame, *extra_columns: str
) -> DataFrame:
    """Count mentions per post and street in its municipality, passing through ``extra_columns``."""
    post_texts = posts.select(
        "record_no", "municipality", *extra_columns, *SEARCHED_FIELDS
    )
    matches = find_phrases(
        post_texts, SEARCHED_FIELDS, _street_phrases(streets), ["municipality"]
    )
    return (
        matches.groupBy(*matches.columns)
        .count()
        .selectExpr(
            "record_no",
            "phrase AS street_key",
            "municipality",
            "count AS n_mentions",
            "n_parishes",
            "parish",
            *extra_columns,
        )
    )


def parish_weekly_mentions(posts: DataFrame, streets: DataFrame) -> DataFrame:
    """Count posts mentioning streets and find the top street per parish and week (Monday start)."""
    group_keys = ["municipality", "parish", "week_start"]
    mentions = (
        street_mentions(posts, streets, "created_at")
        .filter("parish IS NOT NULL")
        .withColumn(
            "week_start", F.trunc(utc_day(parse_created_at("created_at")), "week")
        )
        .filter("week_start IS NOT NULL")
    )
    # Emit one row per post and one per street so that a single aggregation can count both.
    grouping_sets = [[*group_keys, "record_no"], [*group_keys, "street_key"]]
    counts = mentions.groupingSets(
        grouping_sets, *group_keys, "record_no", "street_key"
    ).count()
    top_street_expr = (
        "min(if(street_key IS NULL, NULL, struct(-count, street_key))).street_key"
    )
    return counts.groupBy(*group_keys).agg(
        F.expr("count(record_no) AS n_records"),
        F.expr("count(street_key) AS n_streets"),
        F.expr(f"{top_street_expr} AS top_street"),
    )


def municipality_mentions(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per post and mentioned ``municipality`` from ``watchlist``."""
    municipalities = watchlist.selectExpr("municipality AS mentioned").distinct()
    post_texts = posts.select("record_no", "dataset", "municipality", *SEARCHED_FIELDS)
    phrases = municipalities.withColumn("phrase", phrase_key("mentioned"))
    return (
        find_phrases(post_texts, SEARCHED_FIELDS, phrases)
        .selectExpr(
            "record_no", "mentioned", "dataset", "mentioned = municipality AS is_own"
        )
        .distinct()
    )
