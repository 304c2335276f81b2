"""Small test corpora and plain Python reference implementations of several operators. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import create_small_df

SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Straße İ ǅ 面談 😀\u00a0x\u2028y\x1cz\0",
    "a\r\nb\n\nb",
    "x" * 70_000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int | str, n_words: int, sentence_words: int = 8) -> str:
    """Generate fixed-length sentences of random words, with negligible overlap between seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(4, 11)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (n % sentence_words == 0) for n, word in enumerate(words, 1)
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return create_small_df(
        spark, [(*row, "web")[:3] for row in rows], SCHEMA
    ).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    common_names = [
        "key",
        "found",
        "FOUND_",
        "doc_key",
        "text_key",
        "digest",
        "count",
        "size",
        "row",
        "_their_doc_id",
        "a.b",
    ]
    return df.withColumns({name: F.lit("extra") for name in (*common_names, *names)})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def uses_python_worker(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
