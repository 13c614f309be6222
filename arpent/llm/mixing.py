"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé 1998; Srinivasan 2001).

A source's target divided by its size is the expected number of copies per document, which is rarely an integer.
Rounding each document independently would miss the target. Instead, documents with fractional copies are paired, and
mass (in words) is randomly transferred between them until one has an integer count. This preserves both the total and
each document's expected number of copies. The other document carries over as the pivot for the next pair, first within
its block and then up a tree of blocks.

Uses only built-in Spark functions. All randomness comes from hashes of the documents and the seed.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from arpent.llm.rows import (
    count_words,
    document_key,
    let,
    repeat_rows,
    unique_column_name,
    uniform,
)
from arpent.operators.joins import broadcast_if_small
from arpent.operators.ranking import number_rows, sort_rows
from arpent.scratch import checkpoint, materialize_to_parquet

# Takes one row per `source` with its `source_size`, and adds a `weight` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((col("pos") - 1) % len(weights)).cast("int")
        numbered = number_rows(sort_rows(sources, "source"))
        return numbered.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        ).drop("pos")

    return assign_weights


def compute_source_targets(
    sources: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Add a `target` column computed from `source_size` and `weight`.

    A budget of `total_share` times the total size is allocated by weight. Each target is capped at `max_copies` times
    its source's size, and the excess is redistributed until no target exceeds its cap. Each iteration collects one
    aggregate row.
    """
    sources = checkpoint(sources)
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_copies)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
            count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = (total_share * total_size - max_copies * capped_size) / float(
            uncapped_weight
        )
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_size: int = 128,
) -> DataFrame:
    """Compute how many `copies` of each document to sample, given its `doc_id`, `text` and `source`.

    Returns one row per input row with `doc_id`, `size` in words, `source_size`, the source's `target`, `taken` (words
    sampled), `copies`, `source` and `key`. Each source deviates from its target by less than one document. Duplicate
    rows are aggregated before rounding, and their copies are split among them as evenly as possible.

    Null is a valid source or id. A null or empty text has size 0, and its copies are rounded down. Other columns are
    ignored, and empty input gives an empty plan. Blocks hold `block_size` documents on average.
    """
    doc_sizes = docs.select(_key().alias("key"), count_words("text").alias("size"))
    units = materialize_to_parquet(
        doc_sizes.groupBy("key", "size").agg(count("*").alias("n_rows"))
    )
    source_size = F.sum(col("size") * col("n_rows")).alias("source_size")
    sources = units.groupBy("key.source").agg(source_size, count("*").alias("n_units"))
    sources = compute_source_targets(
        weighting(checkpoint(sources)), total_share, max_copies
    )
    sources = broadcast_if_small(
        sources.select("source", "source_size", "n_units", "target")
    )

    expected = coalesce(try_divide("target", "source_size"), lit(0.0)) * col("n_rows")
    units = units.join(
        sources, col("key.source").eqNullSafe(col("source"))
    ).withColumns(
        {
            "copies": floor(expected),
            "room": col("size").cast("double"),
            "mass": (expected - floor(expected)) * col("size"),
        }
    )
    max_source_units = sources.agg(F.max("n_units")).first()[0] or 0
    rounded = _apply_pivotal_sampling(units, max_source_units, max(block_size, 2), seed)

    total_copies = col("copies") + (col("mass") > 0).cast("long")
    copies = call_function("div", total_copies + col("repeat"), col("n_rows"))
    sampled_words = (copies * col("size")).alias("taken")
    return repeat_rows(rounded, "n_rows", "repeat").select(
        "key.document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as the plan specifies, preserving all columns.

    Rows with the same id, text and source are represented by an arbitrary one of them.
    """
    key_col, copies_col, index_col = (
        unique_column_name(docs, name) for name in ("_key", "_copies", "_copy")
    )
    totals = materialize_to_parquet(
        plan.groupBy("key").agg(
            F.sum("copies").alias("copies"), count("*").alias("n_rows")
        )
    )
    docs = docs.withColumn(key_col, _key())
    docs = (
        docs
        if totals.filter("n_rows > 1").isEmpty()
        else docs.dropDuplicates([key_col])
    )
    planned_docs = docs.join(totals.drop("n_rows").toDF(key_col, copies_col), key_col)
    return repeat_rows(planned_docs, copies_col, index_col).drop(
        key_col, copies_col, index_col
    )


def _key() -> Column:
    return struct("source", document_key().alias("document"))


def _apply_pivotal_sampling(
    units: DataFrame, max_source_units: int, block_size: int, seed: int
) -> DataFrame:
    """Round each unit's `mass` (its fractional copy, in words) to either 0 or its full capacity, `room`.

    Each level divides a source's block count by `block_size`, and each block leaves at most one unit fractional.
    """
    is_fractional = (col("mass") > 0) & (col("mass") < col("room"))
    rounded_dfs, span = [], 1
    while span < max_source_units:
        span *= block_size
        salt = lit(f"{seed}/{span}")
        rounded_dfs.append(units.filter(~is_fractional))
        block_id = pmod(xxhash64(salt, "key"), ceil(col("n_units") / span))
        # Process the largest units first, so the remaining fractional unit tends to be small.
        member = struct("room", *(name for name in units.columns if name != "room"))
        blocks = units.filter(is_fractional).groupBy("source", block_id.alias("block"))
        blocks = blocks.agg(
            sort_array(collect_list(member), asc=False).alias("members")
        )
        units = materialize_to_parquet(
            blocks.select(inline(let(col("members"), _make_pivotal_sampler(salt))))
        )

    rounds_up = uniform(lit(f"{seed}/last"), "key") * col("room") < col("mass")
    return reduce(
        DataFrame.unionByName,
        rounded_dfs,
        units.withColumn("mass", when(rounds_up, col("room")).otherwise(0.0)),
    )


def _make_pivotal_sampler(salt: Column) -> Callable[[Column], Column]:
    """Return a function that updates a block's masses by pairing each member in turn with the current pivot."""

    def make_state(pivot: Column, mass: Column, full_indices: Column) -> Column:
        return struct(
            pivot.alias("open"), mass.alias("mass"), full_indices.alias("full")
        )

    def round_block(members: Column) -> Column:
        def round_pair(state: Column, candidate: Column) -> Column:
            pivot = state["open"]
            pair_mass = state["mass"] + members[candidate]["mass"]

            def allocate_mass(first: Column, second: Column) -> Column:
                overflow = pair_mass - members[first]["room"]
                overflow_state = make_state(
                    second, overflow, concat(state["full"], array(first))
                )
                return when(overflow >= 0, overflow_state).otherwise(
                    make_state(first, pair_mass, state["full"])
                )

            # The pivot gets its maximum or minimum feasible mass, with probabilities that preserve its expected mass.
            max_mass = least(pair_mass, members[pivot]["room"])
            min_mass = greatest(pair_mass - members[candidate]["room"], lit(0.0))
            draw = uniform(members[candidate]["key"], salt)
            pivot_gets_max = draw * (max_mass - min_mass) < state["mass"] - min_mass
            return when(pivot_gets_max, allocate_mass(pivot, candidate)).otherwise(
                allocate_mass(candidate, pivot)
            )

        def apply_state(final_state: Column) -> Column:
            def update_mass(member: Column, index: Column) -> Column:
                mass = when(index == final_state["open"], final_state["mass"])
                mass = mass.when(
                    array_contains(final_state["full"], index), member["room"]
                )
                return member.withField("mass", mass.otherwise(0.0))

            return transform(members, update_mass)

        candidates = F.slice(sequence(lit(1), size(members)), 1, size(members) - 1)
        initial_state = make_state(
            lit(0), members[0]["mass"], array().cast("array<int>")
        )
        return let(aggregate(candidates, initial_state, round_pair), apply_state)

    return round_block
