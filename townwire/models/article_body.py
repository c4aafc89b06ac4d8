"""Layout-independent classification of text blocks as article body or boilerplate.

Pages are split into text blocks, which are weakly labelled wherever the tag-based rules find a
body. A logistic regression is trained on those labels using shallow, layout-independent features
(after Kohlschütter et al., "Boilerplate Detection using Shallow Text Features", 2010), plus one
corpus-level feature: the block's frequency on its site. The model then classifies the blocks of
every page, including pages without ``article`` or ``p`` elements.
"""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from townwire.functions.markup import (
    article_text,
    extract_text_blocks,
    strip_invisible_markup,
    strip_boilerplate,
)
from townwire.operators.articles import (
    MIN_BODY_LENGTH,
    deduplicate_downloads,
    filter_usable_downloads,
)
from townwire.operators.joins import skew_join
from townwire.session import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)

# One in this many labelled pages is held out from training for evaluation.
HOLD_OUT_EVERY = 5

# Features are discretized to a few integer values, so any number of blocks aggregates to a bounded
# table of weighted examples, and training iterations never rescan the pages.
_FEATURES = (
    "round(2 * ln(1 + length(text)))",
    "round(4 * link_share)",
    "ceil(ln(times_on_site))",
    "repeats_title",
    "right(text, 1) IN ('.', '!', '?', '…')",
    "round(ln(1 + length_before))",
    "round(ln(1 + length_after))",
    "round(4 * block_no / n_blocks)",
)
# Without training labels, a block is body if it has roughly 55+ characters and low link density.
_FALLBACK_SCORE = "ln(1 + length(text)) - 4 - 4 * link_share"

_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "link_share": pa.float64(), "label": pa.bool_()})
)


@F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
def _split_into_blocks(pages: pa.Array) -> pa.Array:
    def label_blocks(page: str) -> list[tuple[str, float, bool | None]]:
        body = article_text(strip_boilerplate(page))
        body_lines = set(body.split("\n"))
        return [
            (
                text,
                link_share,
                text in body_lines if len(body) > MIN_BODY_LENGTH else None,
            )
            for text, link_share in extract_text_blocks(page)
        ]

    return pa.array(
        [label_blocks(strip_invisible_markup(page)) for page in pages.to_pylist()],
        _BLOCKS_TYPE,
    )


def extract_page_blocks(downloads: DataFrame) -> DataFrame:
    """Return one row per text block with its features and ``label`` (null if the rules fail)."""
    segmented = filter_usable_downloads(downloads).withColumn(
        "blocks", _split_into_blocks("html")
    )
    pages = deduplicate_downloads(segmented.drop("html"))
    title = "get(blocks, 0).text"
    return (
        checkpoint(pages.selectExpr("*", "try_parse_url(url, 'HOST') AS site"))
        .selectExpr("*", "posexplode_outer(blocks) AS (block_no, block)")
        .selectExpr("* EXCEPT (block)", "block.*")
        .selectExpr(
            "* EXCEPT (blocks)",
            "size(blocks) AS n_blocks",
            f"length(text) > length({title}) / 2 AND contains({title}, text) AS repeats_title",
            "coalesce(length(get(blocks, block_no - 1).text), 0) AS length_before",
            "coalesce(length(get(blocks, block_no + 1).text), 0) AS length_after",
        )
    )


def _with_site_counts(blocks: DataFrame) -> DataFrame:
    keyed = blocks.withColumn("site_block", F.xxhash64("site", "text"))
    counts = keyed.groupBy("site_block").agg(F.expr("count(*) AS times_on_site"))
    duplicate_counts = checkpoint(counts.where("times_on_site > 1"))
    joined = skew_join(keyed, duplicate_counts, "site_block", "left", measure=True)
    return joined.fillna(1, ["times_on_site"])


def _fit_log_odds(labelled: DataFrame) -> Column | None:
    """Fit a logistic regression and return an expression for the log odds that a block is body.

    Return None unless the training data contains both classes.
    """
    features = [F.expr(f"double({feature})") for feature in _FEATURES]
    examples = checkpoint(
        labelled.groupBy(
            F.expr("double(label) AS label"), F.array(*features).alias("features")
        )
        .count()
        .withColumn("features", array_to_vector("features"))
    )
    if not examples.selectExpr("min(label) < max(label)").first()[0]:
        return None
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))


def detect_article_body(downloads: DataFrame) -> DataFrame:
    """Return one row per downloaded URL, with the ``text`` of the blocks classified as body.

    ``confidence`` is the mean probability of the predicted classes. ``rule_agreement`` is the
    fraction of predictions that match the rule-based labels, where available; on ``held_out``
    pages, which are excluded from training, it measures accuracy. ``judged_by`` is ``learned``,
    or ``length_rule`` if the rules produced no usable training data.
    """
    blocks = _with_site_counts(extract_page_blocks(downloads))
    blocks = blocks.withColumn(
        "held_out", F.expr(f"pmod(xxhash64(url), {HOLD_OUT_EVERY}) = 0")
    )
    score = _fit_log_odds(blocks.where("label IS NOT NULL AND NOT held_out"))
    body_expr = (
        "sort_array(collect_list(if(score > 0, struct(block_no, text), NULL))).text"
    )
    return (
        blocks.withColumn("score", F.expr(_FALLBACK_SCORE) if score is None else score)
        .groupBy("download_id", "url", "held_out")
        .agg(
            F.lit("length_rule" if score is None else "learned").alias("judged_by"),
            F.expr("count(text) AS n_blocks"),
            F.expr("count_if(score > 0) AS n_body_blocks"),
            F.expr("avg(1 / (1 + exp(-abs(score)))) AS confidence"),
            F.expr("avg(double((score > 0) = label)) AS rule_agreement"),
            F.expr(rf"array_join({body_expr}, '\n') AS text"),
        )
    )
