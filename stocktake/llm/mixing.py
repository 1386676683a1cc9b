"""Weighted source mixing by pivotal sampling (dependent rounding), using only DataFrame functions.

A source's target gives each of its documents an expected number of copies, say 1.4. Rounding the 0.4 with independent
Bernoulli trials would miss the target by about the square root of the source's size. The pivotal method (Deville and
Tillé, 1998) instead randomly transfers fractional word mass between two documents until one is rounded up or down.
This preserves both the total and each document's expected value. Sampling runs as a tree aggregation, in which each
node passes its one remaining undecided document to its parent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stocktake.llm.frames import WORD, document_key, text_or_empty, uniform
from stocktake.operators.ranking import with_exclusive_cumsum
from stocktake.sinks.workspace import materialize

# Average number of undecided documents per node of the aggregation tree.
FAN_IN = 64


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = with_exclusive_cumsum(sources, "rank", lit(1), [asc_nulls_last("source")])
    return ranked.select(
        "source", lit(list(map(float, cycle)))[col("rank") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the total word count is allocated to sources by ``weights`` (``source``, ``weight``). Each source
    is capped at ``max_copies`` times its own word count, and the excess is redistributed among the others. A source
    deviates from its target by less than its longest document. The result is deterministic given the rows and ``seed``.

    Returns one row per input row with ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the source),
    ``taken`` (words), ``copies`` and ``source``.

    Null is treated as a regular source. Sources without a weight and texts that are null or have no words are never
    sampled. A null ``doc_id`` is allowed. Rows with the same id, text and source are sampled together as one longer
    document. Texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    plan = _compute_copy_counts(docs, weights, budget, max_copies, seed).withColumn(
        "_", explode(sequence(lit(1), "rows"))
    )
    taken = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "key.document.doc_id",
        "size",
        "source_size",
        "target",
        taken,
        "copies",
        "key.origin.source",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row according to its copy count from :func:`plan_mix`, preserving all columns."""
    plan = (
        _compute_copy_counts(docs, weights, budget, max_copies, seed)
        .filter("copies > 0")
        .select("key", "copies")
    )
    rows = docs.select(
        _document_source_key().alias("key"), struct("*").alias("row")
    ).join(plan, "key")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _document_source_key() -> Column:
    return struct(document_key().alias("document"), _source_join_key())


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: float, seed: int
) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    sizes = docs.groupBy(
        _document_source_key().alias("key"), word_count.alias("size")
    ).agg(count("*").alias("rows"))
    sizes = materialize(sizes, "sizes").withColumns(
        {"origin": col("key.origin"), "words": expr("size * rows")}
    )
    sources = sizes.groupBy("origin").agg(
        F.sum("words").alias("source_size"), count("*").alias("documents")
    )
    weights = weights.groupBy(_source_join_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = sources.join(weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(sources, "sources")
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    rates = sizes.join(_with_targets(sources, budget, max_copies), "origin").withColumn(
        "rate", sampling_rate
    )
    rates = materialize(rates, "rates")
    rounded_up = _round_fractions(
        rates, sources.agg(F.max("documents")).first()[0] or 0, seed
    )
    plan = rates.join(rounded_up.withColumn("extra", lit(1)), "key", "left")
    return plan.withColumn("copies", floor("rate") + coalesce("extra", lit(0)))


def _with_targets(sources: DataFrame, budget: float, max_copies: float) -> DataFrame:
    """Add each source's ``target`` by raising the words per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _round_fractions(rates: DataFrame, max_source_docs: int, seed: int) -> DataFrame:
    """Return the ``key`` of each document whose fractional copy count is rounded up."""
    words = col("words").cast("double")
    candidate = struct(
        words.alias("words"), "key", (col("rate") % 1 * words).alias("mass")
    )
    undecided = rates.filter(col("rate") % 1 > 0).select(
        "origin", "documents", candidate.alias("stake")
    )
    selected_dfs, subtree_size = [], 1
    while subtree_size < max_source_docs:
        subtree_size *= FAN_IN
        node = pmod(
            xxhash64(lit(seed), lit(subtree_size), "stake.key"),
            ceil(col("documents") / subtree_size),
        )
        # Process long documents first, so the last undecided one, which causes the rounding error, tends to be short.
        candidates = sort_array(collect_list("stake"), asc=False)
        nodes = undecided.groupBy("origin", "documents", node).agg(
            candidates.alias("stakes")
        )
        sampled = nodes.select(
            "origin",
            "documents",
            _pivotal_sample(col("stakes"), lit(f"{seed}/{subtree_size}")).alias("end"),
        )
        sampled = materialize(sampled, "pivots")
        selected_dfs.append(sampled.select(explode("end.winners").alias("key")))
        undecided = sampled.select(
            "origin", "documents", col("end.holder").alias("stake")
        )
    is_last_selected = uniform(lit(f"{seed}/last"), "stake.key") * col(
        "stake.words"
    ) < col("stake.mass")
    return reduce(
        DataFrame.union,
        selected_dfs,
        undecided.filter(is_last_selected).select("stake.key"),
    )


def _pivotal_sample(candidates: Column, seed: Column) -> Column:
    """Run sequential pivotal sampling, returning the undecided ``holder`` and the rounded-up keys in ``winners``."""

    def pivot_step(acc: Column, candidate: Column) -> Column:
        undecided = acc.holder
        total_mass = undecided.mass + candidate.mass
        gain = least(undecided.words, total_mass) - undecided.mass
        loss = least(candidate.words, total_mass) - candidate.mass

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            rounded_up = _sampling_state(
                donor.withField("mass", total_mass - receiver.words),
                array_append(acc.winners, receiver.key),
            )
            return when(total_mass >= receiver.words, rounded_up).otherwise(
                _sampling_state(receiver.withField("mass", total_mass), acc.winners)
            )

        undecided_receives = uniform(seed, candidate.key) * (gain + loss) < loss
        return when(undecided_receives, transfer_mass(undecided, candidate)).otherwise(
            transfer_mass(candidate, undecided)
        )

    return aggregate(
        F.slice(candidates, 2, size(candidates)),
        _sampling_state(candidates[0], F.slice(candidates.key, 1, 0)),
        pivot_step,
    )


def _sampling_state(undecided: Column, selected_keys: Column) -> Column:
    return struct(undecided.alias("holder"), selected_keys.alias("winners"))
