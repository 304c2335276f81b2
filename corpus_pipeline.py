"""Pipeline from raw documents to packed training sequences: filter, deduplicate documents and spans, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return the documents table schema, with ``n_chars`` recomputed and extra columns dropped.
The first stage removes null and empty texts, the second removes duplicate rows, and every stage
accepts an empty table. See :mod:`holdfast.llm` for how each operator handles these cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.line_quality import evaluate_quality
from holdfast.llm.mixing import apply_mixture, plan_mixture
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.queries import cycled_weights, piece_digests, read_corpus_table
from holdfast.llm.span_dedup import remove_repeated_spans
from holdfast.llm.tables import WORD_PATTERN
from holdfast.sources.workspace import materialize


def _to_documents(df: DataFrame, text_col: str = "text") -> DataFrame:
    n_chars = F.char_length(text_col).cast("long")
    return df.select(
        "doc_id",
        F.col(text_col).alias("text"),
        "lang",
        "source",
        n_chars.alias("n_chars"),
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines, and drop documents that are short, repetitive or lose too much text."""
    return _to_documents(evaluate_quality(docs).filter("kept"), "clean_text")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80 percent similarity on five-word shingles)."""
    return drop_near_duplicates(_to_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occurred earlier, and drop a document only if the removal leaves it with no words."""
    should_keep = (F.col("removed_passages") == 0) | F.col("text").rlike(WORD_PATTERN)
    return _to_documents(remove_repeated_spans(docs).filter(should_keep))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their ``doc_id``."""
    return apply_mixture(_to_documents(docs), plan_mixture(docs, cycled_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return one row per piece, with its token ids."""
    return piece_digests(pack_documents(docs), "source", "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
