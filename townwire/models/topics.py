"""Topic modeling over all archived posts and their comments, summarized per municipality.

A single model is trained across municipalities, so small ones also get reliable topics and results
are comparable. Feature hashing keeps the model size fixed without dropping any words, and every
training iteration samples from all posts. Each topic is then labelled per municipality with the
top terms from that municipality's posts.
"""

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.text import words
from townwire.models.lda import fit_topics, infer_topic_distribution
from townwire.operators.joins import skew_join
from townwire.operators.keys import keep_first, union_all
from townwire.operators.nesting import Posts
from townwire.operators.ordering import top_rows
from townwire.schemas import empty_table
from townwire.session import checkpoint

TOPICS_SCHEMA = {
    "municipality": "string",
    "topic": "int",
    "terms": "string",
    "n_posts": "bigint",
    "share": "double",
}
MIN_WORD_LENGTH = 3
# Words above this document frequency are uninformative and get down-weighted to COMMON_WORD_WEIGHT.
MAX_POST_SHARE = 0.3
COMMON_WORD_WEIGHT = 0.02

_LONG_POST_PARTS = 2**10
_POST_KEY = ["municipality", "dataset", "post"]
_LONG_POST_KEY = ["municipality", "long_post"]
_TOPIC_KEY = ["municipality", "topic"]


def _extract_distinct_words(text: Column) -> Column:
    """Return the distinct words in a text after stripping URLs and markup."""
    cleaned_text = F.regexp_replace(
        text, r"(?=[h<&])(?:https?://\S+|</?\w+>|&\w+;)", " "
    )
    return F.array_distinct(words(cleaned_text, MIN_WORD_LENGTH))


def _tokenize_posts(archive: Posts) -> DataFrame:
    """Extract the distinct ``words`` of each post, including its comments.

    Posts with long comment lists have their words hash-bucketed into rows keyed by ``long_post``.
    """
    texts = archive.records.selectExpr(
        "municipality",
        "dataset",
        "if(platform_id <> '', platform_id, string(record_no)) AS post",
        "record_no",
        "concat_ws(' ', title, text, comments.text) AS text",
        "string(NULL) AS list_id" if archive.long_lists is None else "list_id",
    )
    long_post = F.when(F.isnotnull("list_id"), F.to_json(F.struct(*_POST_KEY)))
    posts = keep_first(texts, _POST_KEY, ["record_no"]).withColumn(
        "long_post", long_post
    )
    tokenized = posts.select(
        *_LONG_POST_KEY, _extract_distinct_words(F.col("text")).alias("words")
    )
    if archive.long_lists is None:
        return tokenized

    long_posts = posts.filter("list_id IS NOT NULL").select(*_LONG_POST_KEY, "list_id")
    comments = archive.with_records(long_posts).long_rows()
    bucketed = (
        tokenized.filter("long_post IS NOT NULL")
        .union(
            comments.select(
                *_LONG_POST_KEY, _extract_distinct_words(F.col("comment.text"))
            )
        )
        .select(*_LONG_POST_KEY, F.explode("words").alias("word"))
        .groupBy(*_LONG_POST_KEY, F.pmod(F.xxhash64("word"), _LONG_POST_PARTS))
        .agg(F.collect_set("word").alias("words"))
    )
    return tokenized.filter("long_post IS NULL").union(
        bucketed.select(*tokenized.columns)
    )


def _build_documents(
    parts: DataFrame, n_features: int, has_long_posts: bool
) -> DataFrame:
    """Return one row per post with hashed term ``counts``. ``words`` is null for long posts."""
    hashing_tf = HashingTF(numFeatures=n_features, inputCol="words", outputCol="counts")
    term_counts = hashing_tf.transform(parts)
    if not has_long_posts:
        return term_counts
    long_post_groups = term_counts.filter("long_post IS NOT NULL").groupBy(
        *_LONG_POST_KEY
    )
    summed = checkpoint(
        long_post_groups.agg(Summarizer.sum(F.col("counts")).alias("counts"))
    )
    return union_all(term_counts.filter("long_post IS NULL"), summed)


def _with_features(term_counts: DataFrame) -> DataFrame:
    idf = IDF(inputCol="counts").fit(term_counts).idf.toArray()
    weights = Vectors.dense(
        np.where(idf < -np.log(MAX_POST_SHARE), COMMON_WORD_WEIGHT, 1)
    )
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    return scaler.transform(term_counts)


def _select_top_terms(scored: DataFrame, n_documents: int, n_terms: int) -> DataFrame:
    """Select the top terms per municipality and topic, by frequency and distinctiveness."""
    term_counts = checkpoint(
        scored.selectExpr("municipality", "main AS topic", "explode(words) AS word")
        .groupBy(*_TOPIC_KEY, "word")
        .count()
    )
    doc_freqs = term_counts.groupBy("word").agg(F.expr("sum(count) AS posts"))
    relevance = F.expr(
        f"ln(1 + count) * sqrt(count / posts) * ln({n_documents + 1} / posts)"
    )
    term_scores = skew_join(term_counts, doc_freqs, "word").withColumn(
        "relevance", relevance
    )
    top_terms = top_rows(
        term_scores, _TOPIC_KEY, [F.desc("relevance"), "word"], n_terms, "place"
    )
    terms_expr = (
        "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS terms"
    )
    return top_terms.groupBy(*_TOPIC_KEY).agg(F.expr(terms_expr))


def post_topics(
    archive: DataFrame | Posts,
    n_topics: int = 10,
    n_terms: int = 10,
    n_features: int = 2**15,
    steps: int = 15,
    seed: int = 1,
) -> DataFrame:
    """Fit a topic model and return one row per municipality and topic.

    ``n_posts`` counts the posts in which the topic is dominant, and ``terms`` holds their top
    terms, or ``''`` if there are none. Each post with at least one word is counted once. ``share``
    is the topic's mean proportion across the municipality's posts and sums to 1 per municipality.
    """
    posts = Posts.of(archive)
    parts = checkpoint(_tokenize_posts(posts)).filter("size(words) > 0")
    documents = _build_documents(
        parts, n_features, has_long_posts=posts.long_lists is not None
    )
    n_documents = documents.count()
    if n_documents == 0:
        return empty_table(parts.sparkSession, TOPICS_SCHEMA)

    features_df = _with_features(documents)
    topics = fit_topics(features_df, n_features, n_topics, steps, seed)
    topic_dist = infer_topic_distribution(parts.sparkSession, F.col("features"), topics)
    dominant_topic = "int(array_position(mix, array_max(mix))) - 1 AS main"
    scored = checkpoint(
        features_df.select(
            *_LONG_POST_KEY, "words", topic_dist.alias("mix")
        ).selectExpr("*", dominant_topic)
    )
    post_words = scored.select(*_LONG_POST_KEY, "words", "main")
    if posts.long_lists is not None:
        post_words = post_words.unionByName(
            parts.join(scored.select("long_post", "main"), "long_post")
        )
    return (
        scored.selectExpr("municipality", "main", "posexplode(mix) AS (topic, weight)")
        .groupBy(*_TOPIC_KEY)
        .agg(
            F.expr("count_if(topic = main) AS n_posts"), F.expr("avg(weight) AS share")
        )
        .join(_select_top_terms(post_words, n_documents, n_terms), _TOPIC_KEY, "left")
        .fillna("", ["terms"])
        .select(*TOPICS_SCHEMA)
    )
