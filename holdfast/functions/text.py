"""Text normalisation and keyword matching."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.values import any_of, first_match

WHITE_SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would keep tabs and non-breaking spaces."""
    # The lookbehind keeps matching time linear on long runs of internal whitespace.
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so ``r&d`` becomes ``R&D`` where ``initcap`` returns ``R&d``."""
    runs = F.regexp_extract_all(text, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def contains_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether any keyword is a case-insensitive substring of the text; false for null."""
    return any_of(F.lower(text).contains(keyword.lower()) for keyword in keywords)


def keyword_bucket(
    text: Column, buckets: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first bucket with a keyword in the text, else ``default``. Nulls are preserved."""
    cases = (
        (contains_any_keyword(text, keywords), bucket)
        for bucket, keywords in buckets.items()
    )
    return F.when(text.isNotNull(), first_match(cases, default))
