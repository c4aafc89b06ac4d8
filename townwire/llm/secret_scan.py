"""Detect credentials and classify them as live or examples by how widely they occur.

A key copied from documentation appears under many unrelated owners, while a leaked key is limited
to the few who use it. Candidates are therefore hashed, and distinct repositories and owners are
counted per hash across the corpus. Only DataFrame operations are used, and no candidate is shuffled
or stored in plaintext.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townwire.llm.corpus import materialize_lookup, row_key
from townwire.operators.joins import skew_join
from townwire.session import stage


class SecretPattern(NamedTuple):
    """A regex for one kind of credential. Group 1 captures the value and must end the match.

    The reported span is the whole match for base patterns and only the value for loose patterns.
    """

    kind: str
    pattern: str
    min_length: int


# Always reported. Spans with the same start are sorted in the order listed here.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{14,})", 18),
    SecretPattern("hex", r"([0-9a-f]{16,})", 16),
)
# Prone to false positives: passwords in URLs, and long mixed-case strings containing digits.
# Reported only when the corpus-wide check classifies them as live.
LOOSE_PATTERNS = (
    SecretPattern("login", r"://[\w.%+-]+:([\w.%+!$&*=~-]+)(?=@)", 8),
    SecretPattern(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*[a-z])(?=[\w-]*[A-Z])(?=[\w-]*\d)([\w-]+)",
        24,
    ),
)
SECRET_PATTERNS = BASE_PATTERNS + LOOSE_PATTERNS

# Values with fewer distinct characters, such as "xxxxxxxx", are treated as placeholders.
MIN_DISTINCT_CHARS = 5
MASK = "[SECRET]"


def find_secrets(
    docs: DataFrame,
    repository: Column | str = "source",
    owner: Column | str | None = None,
    min_example_owners: int = 5,
    min_example_repositories: int = 8,
) -> DataFrame:
    """Return one row per secret occurrence, with corpus-wide counts and a verdict.

    The columns are ``key`` (the ``row_key``), ``kind``, ``start`` and ``end`` (code point offsets,
    end exclusive), ``value_start`` (after any assignment prefix), ``secret_sha256`` (hash of the
    value), ``n_repositories``, ``n_owners`` and ``verdict``. The verdict is ``example`` if both
    counts reach their thresholds, ``placeholder`` if the value has too few distinct characters,
    and ``live`` otherwise. ``owner`` defaults to the repository name up to its first slash.

    Null repositories or owners count as a single unknown value. Secrets from duplicate rows are
    reported once, ids may be null, and other columns are ignored. Texts are scanned in full
    regardless of length. Null or empty texts and empty input produce no rows.
    """
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    keyed_docs = docs.select(row_key(docs), owner, repository, "text")
    candidates = stage(
        _extract_candidates(keyed_docs.toDF("key", "owner", "repository", "text"))
    )
    secret_counts = (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    is_example = f"n_owners >= {min_example_owners:d} AND n_repositories >= {min_example_repositories:d}"
    verdict = f"CASE WHEN {is_example} THEN 'example' WHEN varied THEN 'live' ELSE 'placeholder' END"
    return (
        skew_join(
            candidates.drop("owner", "repository").distinct(),
            secret_counts,
            "secret_sha256",
        )
        .withColumn("verdict", F.expr(verdict))
        .filter(is_base(F.col("kind")) | (F.col("verdict") == "live"))
        .drop("varied")
    )


def is_base(kind: Column) -> Column:
    """Return whether ``kind`` belongs to one of the ``BASE_PATTERNS``."""
    return kind.isin([pattern.kind for pattern in BASE_PATTERNS])


def secrets_per_document(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, its sorted ``find_secrets`` results, if any."""
    keys = docs.select("doc_id", row_key(docs).alias("key"))
    joined = skew_join(keys, _spans_by_key(secrets), "key", "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(docs: DataFrame, secrets: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace every live secret in ``text`` with ``mask``, preserving all rows and columns.

    Only the value of an assignment is masked, and overlapping values share one mask. Texts without
    a live secret, including nulls, are unchanged.
    """
    live_spans = secrets.filter("verdict = 'live'").withColumn(
        "start", F.col("value_start")
    )
    gap_lookup = materialize_lookup(_gaps_by_key(live_spans))

    def apply_mask(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            length = F.coalesce(gap["end"], F.size(characters)) - gap["start"]
            return F.array_join(F.slice(characters, gap["start"] + 1, length), "")

        return F.array_join(F.transform(gap_lookup["gaps"], extract_gap_text), mask)

    # Split each text only once; rescanning it for every gap would take quadratic time.
    masked_text = F.transform(F.array(F.split(docs["text"], "")), apply_mask)[0]
    redacted = (
        F.when(gap_lookup["gaps"].isNull(), docs["text"])
        .otherwise(masked_text)
        .alias("text")
    )
    columns = (docs["`" + name.replace("`", "``") + "`"] for name in docs.columns)
    return docs.join(gap_lookup, row_key(docs) == gap_lookup["key"], "left").select(
        *(
            redacted if name == "text" else column
            for name, column in zip(docs.columns, columns)
        )
    )


def _matches(shape: SecretPattern) -> Column:
    """Extract each match in ``text`` with its value and preceding gap.

    The returned struct's ``matches`` field is null if the pattern does not match.
    """
    pattern = F.lit(shape.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("matched"),
        F.regexp_extract_all("text", pattern, 1).alias("value"),
    )
    return F.struct(
        F.lit(shape.kind).alias("kind"),
        F.lit(shape.min_length).alias("min_length"),
        F.when(F.rlike("text", pattern), matches).alias("matches"),
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Find values of at least ``min_length``, located by a running sum of gap and match lengths."""
    id_columns = ["key", "owner", "repository"]
    matches = (
        docs.select(*id_columns, F.inline(F.array(*map(_matches, SECRET_PATTERNS))))
        .select(
            *id_columns,
            "kind",
            "min_length",
            F.posexplode("matches").alias("place", "step"),
        )
        .filter("step.matched IS NOT NULL")
        .selectExpr(
            *id_columns,
            "kind",
            "min_length",
            "place",
            "length(step.gap) + length(step.matched) AS advance",
            "length(step.matched) AS match_length",
            "length(step.value) AS length",
            "sha2(step.value, 256) AS secret_sha256",
            f"size(array_distinct(split(step.value, ''))) >= {MIN_DISTINCT_CHARS} AS varied",
        )
        .distinct()
    )
    end = F.sum("advance").over(
        Window.partitionBy(*id_columns, "kind").orderBy("place")
    )
    span_length = F.when(is_base(F.col("kind")), F.col("match_length")).otherwise(
        F.col("length")
    )
    start_columns = {
        "start": F.col("end") - span_length,
        "value_start": F.col("end") - F.col("length"),
    }
    return (
        matches.withColumn("end", end.cast("int"))
        .filter("length >= min_length")
        .withColumns(start_columns)
        .select(
            *id_columns,
            "kind",
            "start",
            "end",
            "value_start",
            "secret_sha256",
            "varied",
        )
    )


def _spans_by_key(secrets: DataFrame) -> DataFrame:
    precedence = F.array_position(
        F.lit([pattern.kind for pattern in SECRET_PATTERNS]), F.col("kind")
    )
    detail_columns = "kind", "end", "verdict", "n_repositories", "n_owners"
    span = F.struct("start", precedence.alias("precedence"), *detail_columns)
    return secrets.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _gaps_by_key(secrets: DataFrame) -> DataFrame:
    """Return the sorted ranges of each text outside its secrets. The last has a null ``end``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.lag(F.max("end").over(window), default=0).over(window)
    bounded_gaps = "collect_list(if(start >= covered, struct(covered AS start, start AS `end`), NULL))"
    trailing_gap = "struct(max(`end`) AS start, int(NULL) AS `end`)"
    gaps = F.expr(f"array_append(sort_array({bounded_gaps}), {trailing_gap}) AS gaps")
    return secrets.withColumn("covered", previous_max_end).groupBy("key").agg(gaps)
