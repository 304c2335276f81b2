"""Candidate pair generation within MinHash buckets, avoiding an all-pairs comparison.

Only connectivity matters, so members already in the same component are never compared. Candidates are
not capped: every edge between two members of a bucket is either generated here or implied transitively.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import KeyedRandom
from holdfast.llm.minhash import table_keys
from holdfast.llm.tables import join_per_key
from holdfast.sources.workspace import compact

# Members of unresolved buckets up to this size are compared pairwise; larger buckets are filtered first.
MAX_SMALL_BUCKET_SIZE = 6


def bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the ``bucket``, ``node`` and ``leader`` of every bucket member except the leader.

    Table keys are built only from half-keys shared with another set; most documents have none. The leader
    is the member with the most widely shared half-keys, which is typically the original among its copies.
    """
    half_keys = nodes.select("node", "doc_key", F.explode("half_keys").alias("half"))
    shared_key_counts = compact(
        half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count") + KeyedRandom("doc_key").uniform("leader")
    candidate_nodes = compact(
        join_per_key(half_keys, shared_key_counts, ["half"])
        .groupBy("node", "doc_key")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            centrality.alias("centrality"),
        )
        .filter(F.size("halves") > 1)
    )
    members = candidate_nodes.select(
        "node", "centrality", F.explode(table_keys(F.col("halves"))).alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.max_by("node", "centrality").alias("leader"), F.count("*").alias("n")
    )
    leaders = buckets.filter(F.col("n") > 1).drop("n")
    return join_per_key(members.drop("centrality"), leaders, ["bucket"]).filter(
        F.col("node") != F.col("leader")
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``; an isolated node is its own root."""
    return join_per_key(df, components, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple components, with ``root`` and ``is_crowded``."""
    members = compact(with_components(members.select("bucket", "node"), components))
    buckets = members.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("is_mixed"),
        (F.count("*") > MAX_SMALL_BUCKET_SIZE).alias("is_crowded"),
    )
    return join_per_key(
        members, buckets.filter("is_mixed").drop("is_mixed"), ["bucket"]
    )


def _nest_as_other(df: DataFrame, join_key: str) -> DataFrame:
    return df.select(
        join_key,
        F.struct(*[name for name in df.columns if name != join_key]).alias("other"),
    )


def _select_cross_component_pairs(joined: DataFrame) -> DataFrame:
    pair_cols = [
        F.least("node", "other.node").alias("node"),
        F.greatest("node", "other.node").alias("partner"),
    ]
    return joined.filter(F.col("root") != F.col("other.root")).select(pair_cols)


def find_small_bucket_pairs(members: DataFrame) -> DataFrame:
    """Return the cross-component pairs in buckets with at most :data:`MAX_SMALL_BUCKET_SIZE` members."""
    members = members.select("bucket", "node", "root")
    return _select_cross_component_pairs(
        join_per_key(members, _nest_as_other(members, "bucket"), ["bucket"])
    )


def find_rare_shingle_pairs(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the cross-component pairs that could reach ``min_percent`` similarity, with no false negatives.

    Large buckets arise when documents share a passage and little else, so prefix filtering is applied. With
    shingles ordered rarest first, a similar pair's first common shingle must come early enough in both sets to
    allow the required overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    A document with enough unique text has no such shingle and produces no pairs.
    """

    def can_reach_threshold(max_overlap_col: str, other_size: Column) -> Column:
        return (100 + min_percent) * F.col(max_overlap_col) >= min_percent * (
            F.col("size") + other_size
        )

    size = F.size("shingles").cast("long")
    shingles = shingle_sets.select(
        "node", "root", size.alias("size"), F.explode("shingles").alias("shingle")
    )
    root_counts = (
        shingles.groupBy("shingle")
        .agg(F.count_distinct("root").alias("n_roots"))
        .filter(F.col("n_roots") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_roots"), "shingle")
    prefixes = compact(
        join_per_key(shingles, root_counts, ["shingle"])
        .withColumn("room", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("room") >= min_percent * F.col("size"))
        .drop("n_roots")
    )
    by_root = prefixes.groupBy("shingle", "root").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    by_shingle = by_root.groupBy("shingle").agg(
        F.max_by("root", "n").alias("main_root"), F.min("size").alias("least_size")
    )
    prefixes = (
        join_per_key(prefixes, by_shingle, ["shingle"])
        .filter(can_reach_threshold("room", F.col("least_size")))
        .drop("least_size")
    )
    prefixes = compact(prefixes)
    minority_prefixes = prefixes.filter(F.col("root") != F.col("main_root"))
    joined = join_per_key(
        prefixes, _nest_as_other(minority_prefixes, "shingle"), ["shingle"]
    )
    other_size = F.col("other.size")
    return _select_cross_component_pairs(
        joined.filter(
            can_reach_threshold("room", other_size)
            & can_reach_threshold("other.room", other_size)
        )
    )
