"""Filter URLs using a tree of path templates per host.

The tree is built one level at a time for all hosts together. Variable segments become wildcards,
sibling branches with statistically similar labels are merged so that their subtrees pool their
label counts, and a template is blocked if its smoothed bad-page rate is high.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tables import annotate, ascii_lower, join_per_key, let, alias_columns
from holdfast.sources.workspace import compact

ALLOW, BLOCK = "allow", "block"
# Template wildcards for a rare segment, merged siblings, and all segments beyond the maximum depth.
RARE, MERGED, DEEPER = "{rare}", "*", "**"
# Patterns for the variable parts of a segment, keyed by placeholder.
PLACEHOLDER_PATTERNS = {
    "{id}": r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b",
    "{n}": "[0-9]+",
}
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ["n_urls", "n_labelled", "n_bad"]


@dataclass(frozen=True)
class TemplateRules:
    """Parameters for building the tree and classifying its templates.

    A segment shared by fewer than ``min_urls`` URLs under its parent is treated as variable. A branch with at least
    ``min_labels`` labels merges with its siblings if its bad-page rate is within ``max_z`` standard errors of theirs.
    Purity is that rate after adding ``smoothing`` pseudo-counts at rate ``prior``; a template is blocked at or above
    ``min_purity``. Depth is unlimited unless ``levels`` is set, in which case deeper segments become one wildcard.
    """

    levels: int | None = None
    min_urls: int = 3
    min_labels: int = 3
    max_z: float = 2.0
    smoothing: float = 2.0
    prior: float = 0.25
    min_purity: float = 0.75


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to the path, query or fragment, lowercasing only ASCII letters."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def match_override_rule(url: Column, overrides: Mapping[str, str]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest ``host/path`` match (including parent domains), or null."""
    host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    cases = []
    for rule in sorted(overrides, key=lambda rule: (-len(rule), rule)):
        domain, slash, path_prefix = rule.partition("/")
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(overrides[rule]).alias("verdict")
        )
        cases.append(
            F.when(
                host.endswith(f".{domain}") & path.startswith(slash + path_prefix),
                result,
            )
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _normalise_path(path: Column, max_depth: int | None) -> Column:
    """Replace numbers and ids with placeholders, drop empty segments and collapse any beyond ``max_depth``."""
    for placeholder, pattern in PLACEHOLDER_PATTERNS.items():
        path = F.regexp_replace(path, pattern, placeholder)

    def join_segments(segments: Column) -> Column:
        if max_depth is None:
            return F.concat_ws("/", segments)
        return F.concat_ws(
            "/",
            F.slice(segments, 1, max_depth),
            F.when(F.size(segments) > max_depth, DEEPER),
        )

    return let(F.array_remove(F.split(path, "/"), ""), join_segments)


def _sum_counts(df: DataFrame, *group_keys: str | Column) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _is_similar_to_siblings(rules: TemplateRules) -> Column:
    """Check whether a branch's bad-page rate is close to its siblings' using a two-proportion z-test."""
    n = F.col("n_labelled").cast("double")
    n_parent = F.col("parent_labelled").cast("double")
    pooled_rate = F.try_divide("parent_bad", n_parent)
    variance = n * pooled_rate * (1 - pooled_rate) * (1 - F.try_divide(n, n_parent))
    is_close = (F.col("n_bad") - n * pooled_rate) ** 2 <= rules.max_z**2 * variance
    return (n >= rules.min_labels) & (n_parent > n) & is_close


def _mask_rare_segment(segment: Column, rules: TemplateRules) -> Column:
    return F.when(F.col("n_urls") < rules.min_urls, RARE).otherwise(segment)


def _assign_branch_names(paths: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the assigned branch ``name`` and ``parent_urls`` for each ``segment`` under a ``template``."""
    parent_keys = ["host", "template"]
    branch = _mask_rare_segment(F.col("segment"), rules)
    segments = compact(
        _sum_counts(paths, *parent_keys, "segment").withColumn("branch", branch)
    )
    parents = segments.groupBy(*parent_keys).agg(
        *[F.sum(name).alias(name.replace("n_", "parent_")) for name in _COUNT_COLUMNS]
    )
    branches = join_per_key(
        _sum_counts(segments, *parent_keys, "branch"), parents, parent_keys
    )
    name = F.when(_is_similar_to_siblings(rules), MERGED).otherwise(F.col("branch"))
    branch_names = branches.select(
        *parent_keys, "branch", name.alias("name"), "parent_urls"
    )
    return join_per_key(segments, branch_names, [*parent_keys, "branch"]).select(
        *parent_keys, "segment", "name", "parent_urls"
    )


def _assign_templates(shape_counts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Assign each ``host`` and ``shape`` pair its ``template`` and that template's ``purity``."""
    active_df = compact(
        shape_counts.withColumns({"template": F.lit(""), "is_settled": F.lit(False)})
    )
    completed_df = active_df.limit(0)
    segments = F.split("shape", "/")
    # Finalise a path early if it is its parent's only path or the parent has too few URLs: it cannot merge further.
    is_settled = (F.col("n_urls") == F.col("parent_urls")) | (
        F.col("parent_urls") < rules.min_urls
    )
    for level in count():
        segment = F.when(
            ~F.col("is_settled"), F.nullif(F.get(segments, level), F.lit(""))
        )
        next_level_df = active_df.withColumn("segment", segment).dropna(
            subset="segment"
        )
        if next_level_df.isEmpty():
            break
        completed_df = completed_df.unionByName(active_df.filter(segment.isNull()))
        next_level_df = join_per_key(
            next_level_df,
            _assign_branch_names(next_level_df, rules),
            ["host", "template", "segment"],
        )
        remaining_segments = F.transform(
            F.slice(segments, level + 1, F.size(segments)),
            lambda x: _mask_rare_segment(x, rules),
        )
        template = F.concat_ws(
            "/",
            "template",
            F.when(is_settled, remaining_segments).otherwise(F.array("name")),
        )
        active_df = compact(
            next_level_df.withColumns(
                {"template": template, "is_settled": is_settled}
            ).select(active_df.columns)
        )
    completed_df = completed_df.unionByName(active_df)
    purity = F.try_divide(
        F.col("n_bad") + rules.smoothing * rules.prior,
        F.col("n_labelled") + rules.smoothing,
    )
    purity_df = _sum_counts(completed_df, "host", "template").select(
        "host", "template", purity.alias("purity")
    )
    return join_per_key(completed_df, purity_df, ["host", "template"]).select(
        "host", "shape", "template", "purity"
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    overrides: Mapping[str, str] | None = None,
    rules: TemplateRules = TemplateRules(),
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked, training on ``is_bad`` (true, false, or null if unlabelled).

    ``overrides`` maps a few manual rules such as ``example.org/es/`` to ``allow`` or ``block``; a matching rule
    takes precedence. Every row is returned with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``purity`` added, replacing any existing columns with those names.

    Null URLs and URLs without ``://`` have an empty host and path and share one template. Duplicate rows
    are counted separately. A template without labels has the prior as its purity and is allowed.
    """
    url = F.col("url").cast("string")
    join_keys = {
        "host": url_host(url),
        "shape": _normalise_path(url_path(url), rules.levels),
    }
    shape_counts = pages.select(
        *alias_columns(join_keys), is_bad.alias("is_bad")
    ).groupBy(*join_keys)
    shape_counts = shape_counts.agg(
        *alias_columns(
            dict(
                zip(
                    _COUNT_COLUMNS,
                    [F.count("*"), F.count("is_bad"), F.count_if("is_bad")],
                )
            )
        )
    )
    override = match_override_rule(url, overrides or {})

    def build_output_columns(matched: Column) -> dict[str, Column]:
        learned_verdict = F.when(
            matched["purity"] >= rules.min_purity, BLOCK
        ).otherwise(ALLOW)
        return {
            "host": matched["host"],
            "path": url_path(url),
            "rule": override["rule"],
            "verdict": F.coalesce(override["verdict"], learned_verdict),
            "template": matched["template"],
            "purity": matched["purity"],
        }

    return annotate(
        pages, join_keys, _assign_templates(shape_counts, rules), build_output_columns
    )
