"""Join per-group aggregates back onto their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 << 20


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup table using null-safe key equality.

    The lookup's size is estimated first. A small lookup is broadcast to avoid shuffling ``df``. A larger one
    uses a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    lookup_df = checkpoint(
        lookup_df.withColumnsRenamed({name: f"_lookup_{name}" for name in join_keys})
    )
    n_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if n_bytes <= max_broadcast_bytes:
        lookup_df = F.broadcast(lookup_df)
    else:
        lookup_df = lookup_df.hint("merge")
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_lookup_{name}")) for name in join_keys
    ]
    return df.join(lookup_df, join_conditions, "left").drop(
        *[f"_lookup_{name}" for name in join_keys]
    )
