"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

Each k-gram of tokens gets a rolling hash, and the minimum hash in each sliding window is selected, taking the
rightmost on ties. Selection depends only on the window, so two texts that share ``k + window - 1``
consecutive tokens are guaranteed to share a fingerprint, whose positions locate the match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tables import let, text_or_empty

# Matches a sequence of letters and digits, or a single character from a script written without spaces.
TOKEN_PATTERN = r"[a-z0-9\x{C0}-\x{1FFF}\x{A000}-\x{10FFFF}]+|[\x{3040}-\x{9FFF}]"
_POSITION_MASK = 2**30 - 1


def _sliding_reduce(
    values: Column, width: int, merge: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values by recursive doubling with ``merge(left, right, right_length)``.

    An array shorter than ``width`` is reduced as a single window.
    """

    def shift(array: Column, offset: int) -> Column:
        return F.slice(array, offset + 1, F.size(array))

    def reduce_windows(array: Column, length: int) -> Column:
        if length == 1:
            return array
        if length % 2:
            return F.zip_with(
                reduce_windows(array, length - 1),
                shift(array, length - 1),
                lambda a, b: merge(a, b, 1),
            )
        half = length // 2
        return let(
            reduce_windows(array, half),
            lambda r: F.zip_with(r, shift(r, half), lambda a, b: merge(a, b, half)),
        )

    return let(
        values,
        lambda v: F.slice(
            reduce_windows(v, width), 1, F.greatest(F.size(v) - width + 1, F.lit(1))
        ),
    )


def _merge_rolling_hashes(earlier: Column, later: Column, n_tokens: int) -> Column:
    """Combine the cyclic polynomial hashes of adjacent spans, rotating ``earlier`` one bit per token in ``later``."""
    rotated = F.shiftleft(earlier, n_tokens).bitwiseOR(
        F.shiftrightunsigned(earlier, 64 - n_tokens)
    )
    return rotated.bitwiseXOR(F.coalesce(later, F.lit(0)))


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinter that ignores matches under ``k`` tokens and always detects those of at least ``k + window - 1``."""

    k: int = 4
    window: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.k < 64 or self.window < 1:
            raise ValueError("k must lie from 1 to 63, and the window must be positive")

    def gram_hashes(self, text: Column) -> Column:
        """Return the rolling hash of each k-gram of tokens, ignoring case, whitespace and punctuation."""
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
        )
        return _sliding_reduce(
            F.transform(tokens, lambda token: F.xxhash64(token)),
            self.k,
            _merge_rolling_hashes,
        )

    def fingerprints(self, text: Column) -> Column:
        """Return each selected ``hash`` with the ``position`` of its first token, in text order."""

        def pack_sort_key(gram_hash: Column, position: Column) -> Column:
            """Build a single key that sorts by the hash's top 34 bits, then by descending position."""
            return gram_hash.bitwiseOR(_POSITION_MASK).bitwiseXOR(position.cast("long"))

        def select_fingerprints(hashes: Column) -> Column:
            min_keys = F.array_distinct(
                _sliding_reduce(
                    F.transform(hashes, pack_sort_key),
                    self.window,
                    lambda a, b, _: F.least(a, b),
                )
            )
            positions = F.transform(
                min_keys,
                lambda key: F.bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int"),
            )
            return F.transform(
                positions,
                lambda pos: F.struct(hashes[pos].alias("hash"), pos.alias("position")),
            )

        return let(self.gram_hashes(text), select_fingerprints)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprint arrays, or 1 if both are empty."""
    n_shared = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(n_shared, F.size(F.array_union(left["hash"], right["hash"]))),
        F.lit(1.0),
    )


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated ``hash@position`` entries with hexadecimal hashes."""
    entries = F.transform(
        fingerprints,
        lambda entry: F.concat(F.hex(entry["hash"]), F.lit("@"), entry["position"]),
    )
    return F.array_join(entries, " ")


def with_fingerprints(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Add or replace the ``fingerprints`` column without a shuffle.

    A null or empty text, or one without tokens, has no fingerprints. Any other text has at least one, even if it
    is shorter than ``k`` tokens or a window. Identical texts and duplicate rows get identical fingerprints.
    """
    return docs.withColumn("fingerprints", winnowing.fingerprints(text_or_empty()))
