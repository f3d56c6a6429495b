"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

Each source's target is met with whole copies of all its documents, plus one sample for the remaining fraction.
A document's inclusion probability is proportional to its preference; at 1, the document is always included.
The rest are ranked by random odds divided by inclusion odds and selected in rank order. Sample size is
measured in the target's unit rather than in documents, so variation in document length does not skew the mix.
If a long document at the cutoff would put the sample far from its target size, it is skipped and another run
(a range of ranks) fills the remaining capacity with documents that fit. A large source needs only one run.

To avoid sorting an entire source, a rank histogram locates the bin containing each run's cutoff, and only that
bin is sorted. The result is one sampling plan per source, against which each document is evaluated independently.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.corpus import (
    columns_except,
    unique_column_name,
    bind_once,
    word_count,
)
from reelmart.operators.lookups import skew_aware_join
from reelmart.operators.ordering import assign_sequential_keys
from reelmart.sources.scratch import materialize, materialize_and_measure

RANK_BINS = 4096
# Maximum relative deviation from a source's target before another run is attempted.
TOLERANCE = 0.005
MAX_RUNS = 5

_OUTPUT_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    indexed_sources = assign_sequential_keys(
        sources, "place", [F.asc_nulls_last("source")], start=0
    )
    return indexed_sources.select(
        "source", F.lit(list(cycle))[F.col("place") % len(cycle)].alias("weight")
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds the document's ``size``, its source's ``source_size`` and ``target``, the number of ``copies``, and
    their total size as ``taken``.

    A total of ``budget`` times the corpus size is split across sources by ``weights``. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed. Each source ends up within half a
    document of its target, and usually within ``TOLERANCE``. ``size`` defaults to the word count, and
    ``preference`` to ``log1p(size)``, which slightly favours full documents over stubs.

    Null is treated as a regular source, and sources without a weight get no copies. Documents of size 0 get
    only their source's whole copies, and those without a positive preference are sampled last. Random draws
    hash ``doc_id``, the size and ``seed``, so sampling is deterministic. Rows tied on rank are selected
    together, as one document.
    """
    size = F.coalesce((word_count() if size is None else size).cast("long"), F.lit(0))
    temp_cols = {
        name: unique_column_name(docs, name) for name in ("source_key", "unit", "plan")
    }
    keyed_docs = docs.withColumns(
        {
            temp_cols["source_key"]: _source_key(),
            temp_cols["unit"]: _sampling_unit(size, preference, seed),
        }
    )
    units = materialize(
        keyed_docs.select(temp_cols["source_key"], temp_cols["unit"]).toDF(
            "source_key", "unit"
        )
    )
    plans = _with_samples(
        units, _build_source_plans(units, weights, budget, max_copies)
    )
    joined = skew_aware_join(
        keyed_docs,
        plans.toDF(temp_cols["source_key"], temp_cols["plan"]),
        [temp_cols["source_key"]],
    )
    unit = F.col(temp_cols["unit"])
    plan = F.col(temp_cols["plan"])
    copies = plan.whole_copies + F.when(_is_sampled(unit, plan), 1).otherwise(0)
    values = (
        unit["size"],
        plan.source_size,
        plan.target,
        copies,
        copies * unit["size"],
    )
    return joined.select(
        *columns_except(docs, _OUTPUT_COLUMNS),
        *(value.alias(name) for name, value in zip(_OUTPUT_COLUMNS, values))
    )


def explode_copies(allocated: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` number."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return allocated.withColumn("copy", F.explode(copy_numbers))


def _source_key() -> Column:
    """Build a null-safe string join key from ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _sampling_unit(size: Column, preference: Column | None, seed: int) -> Column:
    """Build a document's sampling struct: ``size``, ``preference`` and a random ``draw`` strictly between 0 and 1."""

    def build_unit(size: Column) -> Column:
        weight = (
            F.log1p(size)
            if preference is None
            else F.nanvl(preference.cast("double"), F.lit(0.0))
        )
        draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 12) + 0.5
        ) / 2**52
        return F.struct(
            size.alias("size"),
            F.greatest(weight, F.lit(1e-6)).alias("preference"),
            draw.alias("draw"),
        )

    return bind_once(size, build_unit)


def _build_source_plans(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, ``whole_copies`` and ``scale`` from preference to inclusion probability."""
    # Sum as decimal so the result does not depend on row order.
    mass = F.sum(
        (F.col("unit.size") * F.col("unit.preference")).cast("decimal(28,8)")
    ).cast("double")
    totals = units.groupBy("source_key").agg(
        F.sum("unit.size").alias("source_size"), mass.alias("mass")
    )
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights.filter("weight > 0"), "source_key", "left").fillna(
            {"weight": 0.0}
        )
    )
    size_cap = F.col("source_size") * max_copies
    target = F.least(
        size_cap.cast("double"),
        F.col("weight") * _solve_budget_per_weight(sources, budget, size_cap),
    )
    whole_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    sample_size = target - whole_copies * F.col("source_size")
    plan = F.struct(
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        sample_size.alias("sample_size"),
        F.try_divide(sample_size, "mass").alias("scale"),
    )
    return sources.select("source_key", plan.alias("plan"))


def _solve_budget_per_weight(
    sources: DataFrame, budget: float, size_cap: Column
) -> float:
    """Return the budget per unit of weight after redistributing the excess from capped sources."""
    share = 0.0
    while True:
        is_capped = F.col("weight") * share >= size_cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, size_cap).otherwise(0)
        )
        next_share = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_share is None or next_share <= share:
            return share
        share = next_share


def _sampling_rank(unit: Column, plan: Column) -> Column:
    """Return random odds divided by inclusion odds, mapped monotonically to [0, 1].

    A rank of 0 is always sampled, and a null rank is never sampled.
    """
    inclusion_prob = F.least(unit.preference * plan.scale, F.lit(1.0))
    numerator = unit.draw * (1 - inclusion_prob)
    denominator = (1 - unit.draw) * inclusion_prob
    return F.when(
        (unit["size"] > 0) & (plan.scale > 0), numerator / (numerator + denominator)
    )


def _with_samples(units: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the ``sample`` closest to each plan's sample size: rank ranges (``runs``) and an optional ``last_rank``."""
    rank = _sampling_rank(F.col("unit"), F.col("plan"))
    ranked = skew_aware_join(units, plans, ["source_key"]).select(
        "source_key", "unit.size", rank.alias("rank")
    )
    search_state = plans.select(
        "source_key",
        (F.col("plan.target") * TOLERANCE).alias("allowed_miss"),
        F.array().alias("runs"),
        F.col("plan.sample_size").alias("room"),
        F.lit(-math.inf).alias("after"),
        F.lit(math.inf).alias("max_size"),
    )
    samples = []
    exceeds_tolerance = F.col("miss") > F.col("allowed_miss")
    for _ in range(MAX_RUNS):
        next_state, n_unconverged = materialize_and_measure(
            _add_rank_range(ranked, search_state), F.count_if(exceeds_tolerance)
        )
        samples.append(next_state)
        if not n_unconverged:
            break
        search_state = next_state.filter(exceeds_tolerance)
    min_error_sample = F.min(F.struct("miss", "runs", "last_rank")).alias("sample")
    best_samples = (
        reduce(DataFrame.union, samples).groupBy("source_key").agg(min_error_sample)
    )
    updated_plan = F.col("plan").withField("sample", F.col("sample"))
    return materialize(
        plans.join(best_samples, "source_key", "left").select(
            "source_key", updated_plan.alias("plan")
        )
    )


def _add_rank_range(ranked: DataFrame, search_state: DataFrame) -> DataFrame:
    """Extend each source's sample by one rank range.

    Documents no larger than ``max_size`` are selected in rank order, starting above ``after``, until one
    exhausts the remaining capacity (``room``). If the sample stops here, that cutoff document is included as
    ``last_rank`` unless it increases the size error (``miss``). The result also holds the search state for the
    next iteration, which skips the cutoff document.
    """
    joined = skew_aware_join(
        ranked,
        search_state.select("source_key", "room", "after", "max_size"),
        ["source_key"],
        "inner",
    )
    binned = joined.withColumn("bin", F.ceil(F.col("rank") * RANK_BINS))
    candidates = binned.filter("rank > after AND size <= max_size")
    cutoff_bins = materialize(_find_last_fitting_step(candidates, "bin").drop("size"))
    cutoffs = _find_last_fitting_step(
        skew_aware_join(
            candidates.drop("room"), cutoff_bins, ["source_key", "bin"], "inner"
        ),
        "rank",
    )
    remaining_capacity = F.col("room")
    error_if_included = F.abs(F.col("size") - F.col("room"))
    return cutoffs.join(search_state.drop("room"), "source_key").select(
        "source_key",
        "allowed_miss",
        F.concat(
            "runs",
            F.array(F.struct("after", F.col("rank").alias("before"), "max_size")),
        ).alias("runs"),
        F.when(error_if_included <= remaining_capacity, F.col("rank")).alias(
            "last_rank"
        ),
        F.least(error_if_included, remaining_capacity).alias("miss"),
        "room",
        F.col("rank").alias("after"),
        remaining_capacity.alias("max_size"),
    )


def _find_last_fitting_step(ranked: DataFrame, step_col: str) -> DataFrame:
    """Return each source's highest ``step_col`` value reached with capacity left, plus its ``room`` and ``size``."""
    step_sizes = ranked.groupBy("source_key", "room", step_col).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy(step_col)
    ) - F.col("size")
    eligible_steps = step_sizes.withColumn(
        "room", F.col("room") - preceding_size
    ).filter("room > 0")
    last_step = F.max(F.struct(step_col, "room", "size")).alias("last")
    return (
        eligible_steps.groupBy("source_key")
        .agg(last_step)
        .select("source_key", "last.*")
    )


def _is_sampled(unit: Column, plan: Column) -> Column:
    rank = _sampling_rank(unit, plan)
    size = unit["size"]
    sample = plan["sample"]
    in_rank_range = F.exists(
        sample.runs,
        lambda run: (run.after < rank) & (rank < run.before) & (size <= run.max_size),
    )
    return (rank == 0) | (rank == sample.last_rank) | in_rank_range
