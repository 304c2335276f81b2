"""Near-duplicate detection: tensored MinHash LSH finds candidate pairs, and exact Jaccard similarity verifies them.

Documents with identical shingle sets are first deduplicated into one node, so exact copies add no further cost.
Each member of an LSH bucket is then compared with the bucket's leader, which resolves duplicate clusters in
linear time. Only buckets that still span several connected components are searched further.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import candidates
from holdfast.llm.components import connected_components
from holdfast.llm.minhash import TensoredBands, build_shingle_sets
from holdfast.llm.tables import (
    MAX_ID,
    ROW_KEY,
    Columns,
    passthrough_columns,
    join_per_key,
    map_texts,
    build_membership_filter,
    alias_columns,
    row_key,
    unique_column_name,
    text_or_empty,
)
from holdfast.llm.words import to_list_array
from holdfast.operators.dedup import first_per_key
from holdfast.operators.parallel import spread
from holdfast.sources.workspace import compact

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

_SIGNATURE_SCHEMA = "doc_id long, doc_key long, text_key long, digest binary, n_shingles long, half_keys array<long>"


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: TensoredBands
) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        half_keys = to_list_array(
            bands.half_keys(shingle_sets).ravel(),
            bands.n_halves * np.arange(batch.num_rows + 1),
        )
        return passthrough_columns(batch) | {
            "digest": shingle_sets.digests(),
            "n_shingles": np.diff(shingle_sets.bounds),
            "half_keys": half_keys,
        }

    return map_texts(spread(texts), compute_batch_signatures, _SIGNATURE_SCHEMA)


def _compute_node_shingles(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute ``shingles`` for the given nodes, which is cheaper than storing them for every document."""

    def compute_batch_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        return {
            "node": batch["node"],
            "shingles": to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.bounds
            ),
        }

    nodes = compact(nodes.select("node", *ROW_KEY))
    prefiltered = texts.select(*ROW_KEY, "text").filter(
        build_membership_filter(nodes.select(*ROW_KEY))
    )
    node_texts = prefiltered.dropDuplicates(ROW_KEY).join(nodes.hint("merge"), ROW_KEY)
    return map_texts(
        node_texts.select("node", "text"),
        compute_batch_shingles,
        "node long, shingles array<long>",
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the (``node``, ``partner``) pairs whose exact Jaccard similarity is at least ``min_percent``."""
    shingle_sets = shingle_sets.select("node", "shingles")
    joined = join_per_key(
        join_per_key(pairs, shingle_sets, ["node"]),
        shingle_sets.toDF("partner", "theirs"),
        ["partner"],
    )
    n_common = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    n_total = F.size("shingles").cast("long") + F.size("theirs")
    return joined.filter(
        (100 + min_percent) * n_common >= min_percent * n_total
    ).select("node", "partner")


def _find_components(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    members = compact(candidates.bucket_members(nodes))
    leader_pairs = compact(
        members.select("node", F.col("leader").alias("partner")).distinct()
    )
    paired_nodes = leader_pairs.select(
        F.explode(F.array("node", "partner")).alias("node")
    ).distinct()
    shingle_sets = compact(
        _compute_node_shingles(
            join_per_key(nodes, paired_nodes, ["node"]), texts, shingle_words
        )
    )
    components = connected_components(
        _verify_pairs(leader_pairs, shingle_sets, min_percent)
    )

    unresolved_members = compact(candidates.get_unresolved_members(members, components))
    pairs = candidates.find_small_bucket_pairs(
        unresolved_members.filter(~F.col("is_crowded"))
    )
    unresolved_nodes = unresolved_members.groupBy("node", "root").agg(
        F.bool_or("is_crowded").alias("is_crowded")
    )
    shingle_sets = compact(join_per_key(shingle_sets, unresolved_nodes, ["node"]))
    if not shingle_sets.filter("is_crowded").isEmpty():
        pairs = pairs.union(
            candidates.find_rare_shingle_pairs(
                shingle_sets.filter("is_crowded"), min_percent
            )
        )
    return connected_components(
        components.union(_verify_pairs(pairs.distinct(), shingle_sets, min_percent))
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, min_percent: int, bands: TensoredBands
) -> DataFrame:
    """Return one row per input row, with its row key, ``component_id`` and ``kept`` flag."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be above 0 and at most 100 percent"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *alias_columns(row_key()),
        text_or_empty().alias("text")
    )
    signatures = compact(_compute_signatures(texts, shingle_words, bands))
    nodes = first_per_key(
        signatures.filter(F.col("n_shingles") > 0), ["digest"], ROW_KEY
    )
    nodes = compact(
        nodes.select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            *ROW_KEY,
            "half_keys"
        )
    )

    components = _find_components(nodes, texts, shingle_words, min_percent)
    node_components = compact(
        candidates.with_components(nodes.drop("half_keys"), components)
    )
    canonical_by_root = node_components.groupBy("root").agg(
        F.min(F.struct(*ROW_KEY)).alias("first")
    )
    canonical_by_digest = join_per_key(
        node_components, canonical_by_root, ["root"]
    ).select("digest", "first")
    canonical_key = F.coalesce("first", F.struct(*ROW_KEY))
    return join_per_key(
        signatures.drop("half_keys"), canonical_by_digest, ["digest"], "left"
    ).withColumns(
        {
            "component_id": F.nullif(canonical_key["doc_key"], F.lit(MAX_ID)),
            "kept": canonical_key == F.struct(*ROW_KEY),
        }
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``kept`` (true for that canonical document). Matches have no false positives. With the default ``bands``,
    the false negative rate is about 1 in 80,000 at exactly 80 percent similarity and far lower above it; see
    :meth:`TensoredBands.miss_chance` before lowering ``min_percent``.

    A text that is null or has no words has no shingles, matches nothing and is kept. Null ids sort last. Rows
    that share an id are compared by their own texts; within one component, the lower text hash is kept.
    Duplicate rows get identical results, and extra columns are ignored.
    """
    return _assign_groups(docs, shingle_words, min_percent, bands).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all columns, deduplicated by row key."""
    key_columns = {
        unique_column_name(docs, name): value for name, value in row_key().items()
    }
    key_counts = (
        _assign_groups(docs, shingle_words, min_percent, bands)
        .groupBy(*ROW_KEY, "kept")
        .count()
    )
    duplicates = compact(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    maybe_duplicate = build_membership_filter(
        duplicates.select(*ROW_KEY).toDF(*key_columns)
    )
    keyed = docs.withColumns(key_columns)
    keys_to_drop = duplicates.filter(~F.col("kept")).select(*ROW_KEY).toDF(*key_columns)
    deduplicated = (
        keyed.filter(maybe_duplicate)
        .dropDuplicates(list(key_columns))
        .join(keys_to_drop.hint("merge"), list(key_columns), "left_anti")
    )
    return keyed.filter(~maybe_duplicate).unionByName(deduplicated).drop(*key_columns)
