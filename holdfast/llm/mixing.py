"""Mix sources to target weights by pivotal sampling (dependent rounding), using only Spark SQL functions.

A source's target gives each of its documents an expected number of copies. The integer part is
guaranteed, and the fractional parts are rounded by the pivotal method (Deville and Tillé, 1998): each step
randomly shifts expected words between two documents until one has all or none of its extra copy. This preserves
every inclusion probability as well as the total. Documents are reduced in a tree of small groups, each of
which passes its one undecided document to the next level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, KeyedRandom
from holdfast.llm.tables import (
    WORD_PATTERN,
    annotate,
    doc_key,
    join_per_key,
    let,
    unique_column_name,
    text_or_empty,
)
from holdfast.operators.ordering import running_totals
from holdfast.operators.parallel import spread
from holdfast.sources.workspace import compact

MAX_COPIES = 3
FAN_IN = 64


def allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Allocate ``budget`` words across sources with a ``source_size`` and a ``weight``, adding a ``target`` column.

    Each target is capped at ``max_copies`` times its source's size; the excess is redistributed by weight.
    """
    sources = sources.withColumn("cap", F.col("source_size") * float(max_copies))
    weighted_sources = sources.filter(F.col("weight") > 0).withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    cumulative = running_totals(
        weighted_sources, [], ["full_at", "source"], ["cap", "weight"]
    )
    # Words per unit of weight rise with each capped source and fall after the last one, so take the maximum.
    candidate_rate = F.try_divide(
        budget - F.col("cap_before"), F.col("weight_total") - F.col("weight_before")
    )
    words_per_weight = cumulative.agg(F.max(candidate_rate)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least("cap", F.col("weight") * words_per_weight)
    ).drop("cap")


def _pivotal_step(state: Column, candidate: Column, seed: int) -> Column:
    """Run one pivotal step on ``candidate`` and the undecided document in ``state``, selecting or rejecting one."""
    pivot = state["held"]
    total_mass = pivot["mass"] + candidate["mass"]
    min_mass = F.greatest(total_mass - candidate["size"], F.lit(0.0))
    max_mass = F.least(pivot["size"], total_mass)
    draw = KeyedRandom(pivot["doc_key"], candidate["doc_key"], seed=seed).uniform(
        "duel"
    )
    pivot_gains_mass = draw * (max_mass - min_mass) < pivot["mass"] - min_mass

    def transfer_mass(pair: Column) -> Column:
        recipient, donor = pair[0], pair[1]
        recipient_selected = F.struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("held"),
            F.concat(state["winners"], F.array(recipient["doc_key"])).alias("winners"),
        )
        donor_rejected = state.withField(
            "held", recipient.withField("mass", total_mass)
        )
        return F.when(total_mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    return let(
        F.when(pivot_gains_mass, F.array(pivot, candidate)).otherwise(
            F.array(candidate, pivot)
        ),
        transfer_mass,
    )


def _sample_within_groups(undecided: DataFrame, seed: int) -> DataFrame:
    """Run pivotal sampling within each group: ``winners`` get the extra copy, and ``held`` remains undecided."""
    groups = undecided.groupBy("source", "group").agg(
        F.sort_array(F.collect_list("held")).alias("entrants")
    )
    candidates = F.col("entrants")
    initial_state = F.struct(
        candidates[0].alias("held"), F.array().cast("array<long>").alias("winners")
    )
    remaining = F.slice(candidates, 2, F.size(candidates))
    final_state = F.aggregate(
        remaining,
        initial_state,
        lambda state, candidate: _pivotal_step(state, candidate, seed),
    )
    return groups.select("source", "group", F.inline(F.array(final_state)))


def pivotal_sample(
    candidates: DataFrame, seed: int = DEFAULT_SEED, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``source`` and ``doc_key`` of the documents whose inclusion probability (``chance``) is rounded up.

    Input rows also need their ``size`` and their source's ``n_documents``. Groups are assigned by hash and
    hold about ``fan_in`` documents at every level of the tree, regardless of source size.
    """
    sort_key = KeyedRandom("doc_key", seed=seed).ticket("pairing")
    candidate = F.struct(
        sort_key.alias("ticket"),
        "doc_key",
        "size",
        (F.col("chance") * F.col("size")).alias("mass"),
    )
    group = F.pmod(sort_key, F.ceil(F.col("n_documents") / fan_in))
    undecided = candidates.filter(F.col("chance") > 0).select(
        "source", group.alias("group"), candidate.alias("held")
    )
    selected = candidates.select("source", "doc_key").limit(0)
    while True:
        group_results = compact(_sample_within_groups(undecided, seed))
        selected = selected.union(group_results.select("source", F.explode("winners")))
        if not group_results.agg(F.max("group")).first()[0]:
            rounded_up = group_results.filter(
                2 * F.col("held.mass") >= F.col("held.size")
            )
            return selected.union(rounded_up.select("source", "held.doc_key"))
        undecided = group_results.select(
            "source", F.floor(F.col("group") / fan_in).alias("group"), "held"
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = DEFAULT_SEED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of copies of each document so that each source's share of the words follows ``weights``.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are excluded. The
    word budget is ``budget_share`` times the word count of ``docs``. Returns ``doc_id``, ``source``, ``size``
    in words, ``source_size``, the source's ``target`` and ``copies``. Each source's word count is within
    half a document of its target, and the result is deterministic regardless of partitioning.

    Rows with the same ``source`` and ``doc_id``, including nulls, are sampled as one document with their sizes
    summed. Documents with no words get zero copies. Extra columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("A group of the tree needs room for at least two documents")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    texts = spread(docs.select("source", "doc_id", "text"))
    doc_sizes = compact(
        texts.groupBy("source", "doc_id").agg(F.sum(word_count).alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = join_per_key(
        sources,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = compact(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    candidates = join_per_key(
        doc_sizes, allocate_source_targets(sources, budget, max_copies), ["source"]
    )
    candidates = compact(
        candidates.withColumns(
            {"doc_key": doc_key(), "chance": expected_copies - F.floor(expected_copies)}
        )
    )
    extra_copies = pivotal_sample(candidates, seed, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copies = (F.floor(expected_copies) + F.coalesce("extra", F.lit(0))).cast("int")
    plan = join_per_key(candidates, extra_copies, ["doc_key", "source"], "left")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` from :func:`plan_mixture`, preserving all columns."""
    copies_col = unique_column_name(docs, "copies")
    join_keys = {"doc_id": F.col("doc_id"), "source": F.col("source")}
    with_copies = annotate(
        docs,
        join_keys,
        plan.select(*join_keys, "copies"),
        lambda matched: {copies_col: matched["copies"]},
    )
    return with_copies.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(copies_col)
