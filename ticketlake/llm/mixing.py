"""Mix sources to target weights using pivotal dependent rounding.

A source sampled at 1.4 times its size contributes one copy of every document, and a second with
probability 0.4. Independent Bernoulli draws would meet the target only in expectation. The pivotal
method (Deville and Tillé, 1998) pairs undecided documents instead: expected word count moves from
one to the other, in a random direction, until one is rounded up or down. This preserves inclusion
probabilities and the pair's total, so a source misses its target by at most half a document.

Pairwise rounding runs within small tree nodes. Each passes one undecided document to the next
level, so a source of any size is distributed over all tasks. Only built-in functions are used.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    join_results,
    alias_columns,
    deterministic_uniform,
    text_or_empty,
    word_count,
)
from ticketlake.operators.ordering import Ordering, running_count
from ticketlake.operators.skew import lookup_join
from ticketlake.sources.scratch import materialize


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source", _source_key()).distinct())
    ranked = Ordering.fit(sources, [], ["source_key"]).scan(
        sources, rank=running_count()
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select("source", F.lit(list(weights))[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Add ``size`` in words, the ``source_size`` and ``target`` of the source, and ``copies``.

    The mix targets ``budget`` times the corpus word count, allocated by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed. ``fan_in`` sets the number of documents per tree node. Sampling depends only on
    ``seed`` and the input rows.

    Null is treated as its own source, and a source without a positive weight contributes nothing.
    Documents without words get zero copies. Duplicate rows all count towards their source and are
    sampled together. See ``ticketlake.llm`` for other edge cases.
    """
    if fan_in < 2:
        raise ValueError("a node needs room for a duel: fan_in must be at least 2")
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = docs.select(*alias_columns(identity("source")), _source_key(), size)
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.sum("size").alias("words"))
    )
    sources = _compute_source_targets(units, weights, budget, max_copies)

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    rates = lookup_join(units, sources, ["source_key"], spread_by="doc_id").withColumn(
        "rate", rate
    )
    rates = materialize(rates)
    max_units = sources.agg(F.max("units")).first()[0] or 0
    rounded_up = _apply_dependent_rounding(rates, max_units, seed, fan_in).withColumn(
        "extra", F.lit(1)
    )

    copies = (F.floor("rate") + F.zeroifnull("extra")).cast("int").alias("copies")
    size_columns = ("size", "source_size", "target")
    plan = rates.join(rounded_up, list(IDENTITY_COLUMNS), "left").select(
        *IDENTITY_COLUMNS, *size_columns, copies
    )
    joined = join_results(docs, identity("source"), plan, "copies")
    return joined.withColumns(
        {name: F.col("copies")[name] for name in (*size_columns, "copies")}
    )


def expand_copies(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a 1-based ``copy_no``."""
    copy_numbers = F.sequence(F.lit(1), "copies")
    return plan.filter(F.col("copies") > 0).withColumn(
        "copy_no", F.explode(copy_numbers)
    )


def _source_key() -> Column:
    """Return a non-null join key that preserves the source's sort order, with nulls last."""
    prefixed_source = F.concat(F.lit("0"), F.col("source").cast("string"))
    return F.coalesce(prefixed_source, F.lit("1")).alias("source_key")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's number of sampling ``units``, ``source_size`` and ``target``."""
    source_sizes = units.groupBy("source_key").agg(
        F.count("*").alias("units"), F.sum("words").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    sources = materialize(source_sizes.join(source_weights, "source_key", "left"))
    # Decimal sums are order-independent, which keeps the downstream sampling deterministic.
    weight = F.greatest(F.col("weight"), F.lit(0)).cast("decimal(28, 12)")
    cap = F.col("source_size") * max_copies

    words_per_weight = 0.0
    while True:
        allocation = weight.cast("double") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(allocation > cap, cap).otherwise(0)),
            F.sum(F.when(allocation <= cap, weight)).cast("double"),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(allocation, cap)).drop("weight")
        words_per_weight = next_words_per_weight


def _apply_dependent_rounding(
    rates: DataFrame, max_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the documents whose ``rate`` is rounded up."""
    seeded_hash = F.xxhash64(F.lit(seed), *IDENTITY_COLUMNS)
    candidate = F.struct(
        F.col("words").cast("double").alias("words"),
        seeded_hash.alias("draw"),
        (F.col("words") * (F.col("rate") % 1)).alias("mass"),
        F.struct(*IDENTITY_COLUMNS).alias("document"),
    )
    leaf = F.pmod(seeded_hash, F.ceil(F.col("units") / fan_in))
    undecided = rates.filter(F.col("rate") % 1 > 0).select(
        "source_key", leaf.alias("node"), candidate.alias("held")
    )

    selected_by_level = []
    while max_units > 1:
        candidates = F.sort_array(F.collect_list("held"), asc=False)
        nodes = undecided.groupBy("source_key", "node").agg(
            candidates.alias("contenders")
        )
        outcome = _round_pairwise(F.col("contenders"), level=len(selected_by_level))
        nodes = materialize(
            nodes.select("source_key", "node", outcome.alias("outcome"))
        )
        selected_by_level.append(nodes.select(F.inline("outcome.won")))
        parent = F.floor(F.col("node") / fan_in).alias("node")
        undecided = nodes.select("source_key", parent, "outcome.held")
        max_units = math.ceil(max_units / fan_in)

    selected_at_root = undecided.filter(2 * F.col("held.mass") >= F.col("held.words"))
    return reduce(
        DataFrame.unionByName,
        selected_by_level,
        selected_at_root.select("held.document.*"),
    )


def _round_pairwise(candidates: Column, level: int) -> Column:
    """Apply pivotal rounding to the candidates of one node.

    Return a struct of the documents rounded up (``won``) and the one still undecided (``held``).
    """

    def transfer_mass(state: Column, recipient: Column, donor: Column) -> Column:
        total = recipient.mass + donor.mass
        recipient_rounded_up = F.struct(
            donor.withField("mass", total - recipient.words).alias("held"),
            F.array_append(state.won, recipient.document).alias("won"),
        )
        donor_rounded_down = F.struct(
            recipient.withField("mass", total).alias("held"), state.won.alias("won")
        )
        return F.when(total >= recipient.words, recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    def round_pair(state: Column, candidate: Column) -> Column:
        pivot = state.held
        gain = F.least(pivot.words - pivot.mass, candidate.mass)
        loss = F.least(candidate.words - candidate.mass, pivot.mass)
        pivot_gains = (
            deterministic_uniform(candidate.draw, F.lit(level)) * (gain + loss) < loss
        )
        return F.when(pivot_gains, transfer_mass(state, pivot, candidate)).otherwise(
            transfer_mass(state, candidate, pivot)
        )

    first = candidates[0]
    initial_state = F.struct(
        first.alias("held"), F.array_repeat(first.document, 0).alias("won")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, round_pair
    )
