"""Predefined ``query(spark, data_dir)`` functions over a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.language_model import Training, fit_language_model, score_texts
from holdfast.llm.line_quality import METRIC_COLUMNS, evaluate_quality
from holdfast.llm.mixing import plan_mixture
from holdfast.llm.near_duplicates import group_near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.span_dedup import remove_repeated_spans
from holdfast.llm.toxicity import fit_toxicity, score_toxicity
from holdfast.llm.url_templates import ALLOW, BLOCK, match_override_rule, classify_urls
from holdfast.operators.ordering import with_row_number
from holdfast.sources.tables import table_path

WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Keywords that weakly label a page as spam. A template is blocked only if most of its pages contain them.
SPAM_WORDS = (
    "adult",
    "ads",
    "bets",
    "betting",
    "casino",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through :data:`WEIGHT_CYCLE` in code-point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", F.col("source").isNull())
    )
    cycle_index = ((F.col("rank") - 1) % len(WEIGHT_CYCLE)).cast("int")
    weight = F.lit(list(WEIGHT_CYCLE))[cycle_index]
    return with_row_number(sources, ["is_null", "source"], "rank").select(
        "source", weight.alias("weight")
    )


def piece_digests(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's position, a CRC32 checksum of its token ids, and any ``extra_columns``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _id_hash_bucket(n_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences with the corpus's source mixture and return each piece's position."""
    return piece_digests(pack_documents(read_corpus_table(spark, data_dir)), "source")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing passages that occur earlier in the corpus."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "text", "removed_passages", "removed_bytes")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "depleted",
        "removed_lines",
        "removed_words",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mixture using :func:`cycled_weights`."""
    docs = read_corpus_table(spark, data_dir)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = plan_mixture(docs, cycled_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir), shingle_words=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of the ids are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _id_hash_bucket(3) == 1
    scores = score_toxicity(
        docs,
        fit_toxicity(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _id_hash_bucket(10).eqNullSafe(0)
    model = fit_language_model(docs.filter(~held_out), Training(store_parts=False))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to its path template.

    Templates are trained on the rule verdicts, with :data:`SPAM_WORDS` in the content labeling unmatched pages.
    """
    is_blocked = match_override_rule(F.col("url"), URL_RULES)["verdict"] == BLOCK
    has_spam = F.col("html").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        F.coalesce(is_blocked, has_spam),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
