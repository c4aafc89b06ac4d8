"""Commenter metrics: distinct author counts and the most active accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.dates import parse_created_at, utc_day
from townwire.operators.joins import skew_join
from townwire.operators.keys import keep_first, drop_empty_keys


def distinct_commenters(
    comments: DataFrame, videos: DataFrame, precision: int = 12
) -> DataFrame:
    """Count comments and approximate distinct authors per municipality, by month and overall.

    Authors are counted with HyperLogLog sketches of ``2 ** precision`` registers (1.6% standard
    error at 12). The ``all`` period merges the monthly sketches, so each comment is hashed once.
    """
    valid_videos = drop_empty_keys(videos, "video_id").select(
        "video_id", "line_no", "municipality"
    )
    video_lookup = keep_first(valid_videos, "video_id", ["line_no"]).drop("line_no")
    month = F.substring(
        utc_day(parse_created_at("published_date")).cast("string"), 1, 7
    )
    valid_comments = drop_empty_keys(comments, "author").select(
        "video_id", "author", month.alias("month")
    )
    monthly = (
        skew_join(valid_comments, video_lookup, "video_id")
        .groupBy("municipality", "month")
        .agg(
            F.expr("count(*) AS n"),
            F.hll_sketch_agg("author", precision).alias("authors"),
        )
    )
    return (
        monthly.selectExpr(
            "*", "explode(array(coalesce(month, 'unknown'), 'all')) AS period"
        )
        .groupBy("municipality", "period")
        .agg(
            F.expr("sum(n) AS n_comments"),
            F.expr("hll_sketch_estimate(hll_union_agg(authors)) AS n_authors"),
        )
    )


def frequent_commenters(
    comments: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return authors who wrote at least ``1 / share_denominator`` of the comments with an author.

    Counts are exact. Partial aggregation shuffles one count per author per task, so very active
    authors do not cause skew.
    """
    counts = (
        drop_empty_keys(comments, "author")
        .groupBy("author")
        .agg(F.expr("count(*) AS n_comments"))
    )
    total = drop_empty_keys(comments, "author").selectExpr("count(*)").scalar()
    return counts.withColumn("n_total", total).filter(
        f"n_comments * {share_denominator} >= n_total"
    )
