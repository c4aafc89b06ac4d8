"""Extract article text from downloaded news pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from townwire.functions.markup import (
    article_text,
    tidy_text,
    strip_invisible_markup,
    strip_boilerplate,
)
from townwire.operators.keys import keep_first
from townwire.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Article text must exceed this length to count as the body; otherwise it is treated as a teaser.
MIN_BODY_LENGTH = 200
IS_USABLE = "status = 200 AND html IS NOT NULL"

_CANDIDATES_TYPE = pa.struct({"primary": pa.string(), "fallback": pa.string()})


def filter_usable_downloads(downloads: DataFrame) -> DataFrame:
    """Return downloads with HTTP status 200 and non-null HTML."""
    return downloads.where(IS_USABLE).select("url", "download_id", "html")


def deduplicate_downloads(pages: DataFrame) -> DataFrame:
    """Keep the first download per URL. Extract the text first to avoid shuffling raw HTML."""
    return keep_first(pages, "url", ["download_id"])


@F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
def _find_candidates(pages: pa.Array) -> pa.Array:
    def extract_candidates(page: str) -> tuple[str, str | None]:
        content = strip_boilerplate(strip_invisible_markup(page))
        primary = article_text(content)
        return primary, None if len(primary) > MIN_BODY_LENGTH else tidy_text(content)

    return pa.array(
        [extract_candidates(page or "") for page in pages.to_pylist()], _CANDIDATES_TYPE
    )


def extract_candidate_bodies(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``primary`` (the first article's paragraphs) and ``fallback``.

    The fallback is the full page text with boilerplate removed. It is computed only when the
    primary text is too short.
    """
    extracted = pages.withColumn("html", _find_candidates("html"))
    return extracted.selectExpr("* EXCEPT (html)", "html.*")


def choose_article_text(candidates: DataFrame) -> DataFrame:
    """Replace the candidate columns with the selected ``text`` and its extraction ``method``."""
    is_body = F.length("primary") > MIN_BODY_LENGTH
    output_columns = {
        "method": F.when(is_body, "primary")
        .when(F.expr("fallback <> ''"), "fallback")
        .otherwise("none"),
        "text": F.when(is_body, F.col("primary")).otherwise(
            F.expr("coalesce(fallback, '')")
        ),
    }
    return candidates.withColumns(output_columns).drop("primary", "fallback")


def extract_article_text(downloads: DataFrame) -> DataFrame:
    """Return ``url``, ``download_id``, ``method`` and ``text`` per URL with a usable download."""
    return deduplicate_downloads(
        choose_article_text(
            extract_candidate_bodies(filter_usable_downloads(downloads))
        )
    )
