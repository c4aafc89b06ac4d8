"""Synthetic documents and reference implementations of steps shared by several operators."""

import os
import random
import re
import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import data_dir, table
from townwire.llm.corpus import TABLES

SYLLABLES = (
    "ba be bi da de do ka ke la li lo ma me mi na ne no ra re ri sa so ta te tu é ñu"
).split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key count score kept start end length ids row spans digest label cell shard slot piece rank"
    " ticket sender measures levels copies owner toxic node group leaf a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def _build_vocabulary() -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(3000)]


def generate_text(n_words: int, seed: int) -> str:
    """Generate synthetic text with a Zipf-like word distribution."""
    weights = [1 / (rank + 3) for rank in range(len(_build_vocabulary()))]
    return " ".join(
        random.Random(seed).choices(_build_vocabulary(), weights, k=n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with null, empty, duplicate, very long and unusual values."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (5, "ONE"),
        (
            6,
            "a\u00a0b\u2003c\x1cd \x00 İ ẞ ΟΔΟΣ e\u0301 \u0301 J\u030c 😀 語 <|endoftext|> it's",
        ),
        (7, generate_text(60, 1)),
        (7, generate_text(60, 1)),
        (8, generate_text(60, 1)),
        (9, generate_text(40_000, 2)),
        (10, "x" * 20_000),
        (None, generate_text(30, 3)),
        (None, None),
        (-(2**63), generate_text(25, 4)),
        (2**63 - 1, generate_text(25, 5)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows, adding conflicting columns."""
    docs = table(spark, TABLES["documents"], rows).repartition(3)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def given(name: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(
    text: str | None, end_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
