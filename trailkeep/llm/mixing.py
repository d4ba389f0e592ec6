"""Mix sources to target weights using balanced sampling.

A source's target divided by its size gives the expected number of copies of each of its documents.
The integer part is always included. The fractional part is sampled with the cube method, so the
source meets both its target word count and the corresponding document count without the variance
of independent sampling.

Each source is hash-partitioned into groups of bounded size, each of which decides all but a few
documents. Undecided documents are merged into fewer groups until a single group runs the landing
phase. Only narrow rows are shuffled for this. Only `doc_id`, `text` and `source` are read, so other
columns can have any name.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.llm import cube
from trailkeep.llm.columns import sanitize_text, words
from trailkeep.llm.documents import join_documents, identity
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.running import RunningAggregate, with_running_aggregates
from trailkeep.operators.versions import explode_by_count, repeat
from trailkeep.session import materialize, materialize_measuring

# Documents left undecided per group, so the next pass can balance out large documents.
_MAX_UNDECIDED_PER_GROUP = 64

# A source's final group reserves documents totalling this multiple of its largest document's size.
_RESERVE_FACTOR = 4


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("last", F.col("source").isNull())
    )
    ranked = with_running_aggregates(
        sources, [], ["last", "source"], place=RunningAggregate(F.sum, F.lit(1))
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    group_size: int = 4096,
) -> DataFrame:
    """Compute the number of `copies` of each row in the mix and the resulting word count, `taken`.

    A budget of `fraction` times the total word count is split across sources by `weights`, which
    has `source` and `weight` columns. Each `target` is capped at `max_copies` times `source_size`,
    and the excess is redistributed to the other sources. Null is treated as a regular source.
    Sources with no positive weight or no words get no budget. Null text has `size` 0. Duplicate
    rows are sampled individually.

    A source is usually within a few words of its target, unless individual documents dominate it.
    The result depends only on the rows and parameters, not on row order or partitioning.
    """
    if group_size < 2 * _MAX_UNDECIDED_PER_GROUP:
        raise ValueError(
            f"a group must hold at least {2 * _MAX_UNDECIDED_PER_GROUP} documents"
        )
    word_count = F.size(words(sanitize_text("text"))).cast("long").alias("size")
    distinct_docs = materialize(
        docs.select(identity("source"), "source", word_count)
        .groupBy("identity", "source", "size")
        .agg(F.count("*").alias("rows"))
    )
    source_stats = distinct_docs.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.sum("rows") / group_size).alias("groups"),
    )
    targets = _with_targets(source_stats, weights, fraction, max_copies)
    units = join_by_key(
        explode_by_count(distinct_docs, "rows"), targets, ["source"], nulls_match=True
    )
    units = units.withColumns(
        {
            "draw": F.xxhash64("identity", "rows", F.lit(seed)),
            "copies": F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        }
    )
    (max_groups,) = targets.agg(F.max("groups")).first()
    sampled = _sample_copies(
        units, max_groups or 1, group_size // _MAX_UNDECIDED_PER_GROUP
    )
    return sampled.withColumn("copies", F.col("copies").cast("long")).select(
        "identity.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        "identity",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` by its planned number of copies, preserving all columns.

    Rows with the same id, text and source count as one document, represented by one of those rows.
    """
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("identity")
        .agg(F.sum("copies").alias("copies"))
    )
    selected_docs = join_documents(materialize(copy_counts), docs, identity("source"))
    return repeat(selected_docs, "copies").select("row.*")


def _with_targets(
    source_stats: DataFrame, weights: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Add each source's `target` by water-filling, redistributing the excess to uncapped sources."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weighted = join_by_key(
        source_stats, positive_weights, ["source"], "left", nulls_match=True
    )
    weighted, total_words = materialize_measuring(weighted, F.sum("source_size"))
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_words, uncapped_weight = weighted.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            # Sum as decimal because a floating-point sum depends on row order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (fraction * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            return weighted.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = next_scale


def _sample_copies(units: DataFrame, max_groups: int, fan_in: int) -> DataFrame:
    """Sample integer counts from the expected `copies`, merging `fan_in` groups into one per pass."""
    decided = []
    is_integer = F.col("copies") == F.floor("copies")
    while True:
        bucketed = units.withColumn("group", F.pmod("draw", "groups"))
        balanced = bucketed.groupBy("source", "group").applyInArrow(
            _balance_group, bucketed.schema
        )
        if max_groups == 1:
            return reduce(DataFrame.union, decided, balanced)
        balanced = materialize(balanced)
        decided.append(balanced.filter(is_integer))
        units = balanced.filter(~is_integer).withColumn(
            "groups", F.ceil(F.col("groups") / fan_in)
        )
        max_groups = math.ceil(max_groups / fan_in)


def _balance_group(group: pa.Table) -> pa.Table:
    """Run the cube method's flight phase, plus the landing phase for a source's only group.

    The random number generator is seeded from the group's rows.
    """
    group = group.sort_by("draw")
    num_groups = group["groups"][0].as_py()
    rng = np.random.default_rng([group["draw"][0].as_py() % (1 << 64), num_groups])
    inclusion_probs, base_copies = np.modf(group["copies"].to_numpy())
    sizes = group["size"].to_numpy().astype(float)
    if num_groups > 1:
        cube.run_flight_phase(inclusion_probs, sizes, rng, _MAX_UNDECIDED_PER_GROUP)
    else:
        num_reserved = _RESERVE_FACTOR * sizes.max() / max(np.median(sizes), 1)
        cube.run_flight_phase(
            inclusion_probs,
            sizes,
            rng,
            max(_MAX_UNDECIDED_PER_GROUP, int(num_reserved)),
        )
        cube.round_remaining_units(inclusion_probs, sizes, rng)
    copies_index = group.schema.get_field_index("copies")
    return group.set_column(
        copies_index, group.field(copies_index), [base_copies + inclusion_probs]
    )
