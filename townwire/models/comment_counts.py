"""Impute missing video comment counts from views and likes."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from townwire.platforms.youtube import deduplicate_videos

# Treat views and likes as collinear when 1 - r^2 between them is at or below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def _compute_moments(train_df: DataFrame) -> Row:
    """Compute the sufficient statistics for a least-squares fit in a single aggregation."""
    log_counts = train_df.selectExpr(
        "log1p(views) AS v", "log1p(likes) AS l", "log1p(comments_count) AS c"
    )
    return log_counts.selectExpr(
        "count(*) AS n",
        "min(v) < max(v) AND min(l) < max(l) AS both_vary",
        *(f"avg({name}) AS {name}" for name in "vlc"),
        *(f"covar_pop({a}, {b}) AS {a}{b}" for a, b in ("vv", "ll", "vl", "vc", "lc")),
    ).first()


def _fit_least_squares(m: Row) -> Column | None:
    if not m.both_vary:
        return None
    determinant = m.vv * m.ll - m.vl**2
    if determinant <= _COLLINEARITY_TOLERANCE * m.vv * m.ll:
        return None
    views_coef = (m.vc * m.ll - m.lc * m.vl) / determinant
    likes_coef = (m.lc * m.vv - m.vc * m.vl) / determinant
    return (
        m.c
        + views_coef * (F.log1p("views") - m.v)
        + likes_coef * (F.log1p("likes") - m.l)
    )


def estimate_comment_counts(videos: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each video with a missing comment count.

    Regresses ``ln(1 + comments)`` on ``ln(1 + views)`` and ``ln(1 + likes)`` by least squares over
    the ``n_trained`` videos that have all three. The estimate is null without a unique solution.
    """
    counts = videos.select("video_id", "line_no", "views", "likes", "comments_count")
    valid_videos = deduplicate_videos(counts).filter("views >= 0 AND likes >= 0")
    moments = _compute_moments(valid_videos.filter("comments_count >= 0"))
    log_pred = _fit_least_squares(moments)
    estimate = (
        F.lit(None) if log_pred is None else F.greatest(F.expm1(log_pred), F.lit(0.0))
    )
    return valid_videos.filter("comments_count IS NULL").select(
        "video_id",
        "views",
        "likes",
        estimate.cast("double").alias("estimate"),
        F.lit(moments.n).cast("bigint").alias("n_trained"),
    )
