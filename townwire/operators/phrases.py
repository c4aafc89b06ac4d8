"""Keyword and phrase matching at scale, ignoring case, accents and punctuation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.text import ColumnOrName, fold_name, null_to_empty, words
from townwire.operators.joins import skew_join
from townwire.session import checkpoint

# Number of hash buckets for the first words of phrases. Bounds the size of the broadcast table.
FIRST_WORD_SLOTS = 1 << 18


def keyword_search(posts: DataFrame, term: str) -> DataFrame:
    """Return posts with ``term`` in the title (``in_title``) or text (``in_text``), all normalized."""
    (normalized_term,) = (
        posts.sparkSession.range(1, numPartitions=1)
        .select(fold_name(F.lit(term)))
        .first()
    )
    match_flags = {
        f"in_{field}": F.coalesce(
            fold_name(field).contains(normalized_term), F.lit(False)
        )
        for field in ("title", "text")
    }
    return posts.withColumns(match_flags).filter("in_title OR in_text")


def phrase_key(name: ColumnOrName) -> Column:
    """Build the match key for a name: its words joined by single spaces."""
    return null_to_empty(F.array_join(words(name), " "))


def find_phrases(
    records: DataFrame,
    text_cols: Sequence[str],
    phrases: DataFrame,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per whole-word occurrence of a ``phrase`` in a record's ``text_cols``.

    The output has the record's other columns and those of ``phrases``. ``scope_keys`` are extra
    join keys. Word n-grams are equi-joined to the phrases, so neither side needs to be small.
    A bounded lookup table restricts n-grams to positions where a phrase of that length may start.
    """

    def bucket_expr(word: str) -> str:
        return f"pmod(xxhash64({word}), {FIRST_WORD_SLOTS}) AS _slot"

    phrases = checkpoint(phrases.filter("phrase <> ''"))
    lengths_by_bucket = (
        phrases.selectExpr("split(phrase, ' ') AS words")
        .groupBy(F.expr(bucket_expr("words[0]")))
        .agg(F.expr("collect_set(size(words)) AS _lengths"))
    )
    other_cols = [name for name in records.columns if name not in text_cols]
    ngrams = (
        records.select(*other_cols, F.explode(F.array(*text_cols)).alias("_text"))
        .filter("_text IS NOT NULL")
        .select(*other_cols, words("_text").alias("_words"))
        .selectExpr("*", "posexplode(_words) AS (_place, _word)")
        .selectExpr("*", bucket_expr("_word"))
        .join(F.broadcast(lengths_by_bucket), "_slot")
        .selectExpr("*", "explode(_lengths) AS _length")
        .filter("_place + _length <= size(_words)")
        .selectExpr(
            *other_cols, "array_join(slice(_words, _place + 1, _length), ' ') AS phrase"
        )
    )
    return skew_join(ngrams, phrases, [*scope_keys, "phrase"])
