"""Mix data sources to target weights using pivotal rounding (Deville and Tille, Biometrika 1998).

A source's target implies a fractional number of copies of each document. Rounding these independently would
add sampling error to the total. Instead, word mass is randomly transferred between pairs of fractions until one
is an integer, preserving their weighted sum and expected values. Each group's remaining fraction moves up a
tree to be paired with those of other groups, until at most one fraction per source remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import LookupTable
from learngain.distributed.ranking import add_running_totals
from learngain.llm.arrays import mix_hash64
from learngain.llm.words import text_or_empty, word_count

_INTEGER_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus word count, using each source at most ``max_epochs`` times.

    ``fan_in`` is the number of fractions combined at each node of the rounding tree.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 1024

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1 or self.fan_in < 2:
            raise ValueError("A mix needs share >= 0, max_epochs >= 1 and fan_in >= 2.")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = documents.select("source", F.lit(1).alias("n")).distinct()
    ranked_df = add_running_totals(sources, ["n"], [F.asc_nulls_last("source")])
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return ranked_df.select(
        "source",
        weights[((F.col("n_running") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the number of ``copies`` of each row in the mix. ``weights`` has a ``weight`` per ``source``.

    Returns, for each input row, ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``copies``, and ``taken`` (copies times size). Words are allocated to sources by weight, and any
    excess over ``max_epochs`` is redistributed. Each document gets its source's sampling rate rounded up or down.
    A source's last fraction is rounded to the nearest integer, so its total is within half a document of the target.

    The result depends on the rows and the seed, not on row order or partitioning. Null is treated as a regular
    source. Sources without a positive weight get no copies, nor do null texts or texts without words. Long texts
    are not truncated. Duplicate rows and rows with null or duplicate ids count as separate documents. Empty
    input gives an empty result.
    """
    plan_df = _allocate_copies(documents, F.col("doc_id"), weights, settings)
    return plan_df.selectExpr(
        "payload AS doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the documents with their original columns, each repeated as specified by :func:`plan_mix`."""
    sampled_df = _allocate_copies(documents, F.struct("*"), weights, settings).filter(
        "copies > 0"
    )
    return sampled_df.selectExpr("payload", "explode(sequence(1L, copies))").select(
        "payload.*"
    )


def _allocate_copies(
    documents: DataFrame, payload: Column, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    df = materialise(
        documents.select(
            payload.alias("payload"),
            F.monotonically_increasing_id().alias("row_id"),
            _stratum_key(),
            word_count(text_or_empty()).alias("size"),
            F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw"),
        )
    )
    source_targets = LookupTable.of(_compute_source_targets(df, weights, settings))
    ranked_df = add_running_totals(
        df.drop("payload").withColumn("n", F.lit(1)),
        ["n"],
        ["draw", "row_id"],
        ["stratum"],
    )
    leaves = source_targets.join_onto(
        ranked_df, ["stratum"], spread_by=["row_id"]
    ).selectExpr(
        "row_id",
        "stratum",
        "size",
        "draw",
        "n_running - 1 AS node",
        "if(size > 0, rate, 0D) AS copies",
    )
    max_source_rows = source_targets.table.agg(F.max("n_rows")).first()[0] or 0
    copies = _round_hierarchically(leaves, max_source_rows, settings.fan_in)
    allocations = source_targets.join_onto(
        copies, ["stratum"], spread_by=["row_id"]
    ).drop("stratum")
    return df.join(allocations.hint("merge"), "row_id")


def _stratum_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _compute_source_targets(
    df: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target`` word count and the sampling ``rate`` (copies per document) that meets it.

    Uses water-filling: sources reach their cap in order of size per weight. Capping a prefix of them and dividing
    the remaining words among the rest gives a level of words per weight; the correct prefix maximises that level.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        _stratum_key()
    )
    sources = materialise(
        df.groupBy("stratum")
        .agg(F.expr("sum(size) AS source_size"), F.expr("count(*) AS n_rows"))
        .join(
            valid_weights.agg(F.expr("double(max(weight)) AS weight")),
            "stratum",
            "left",
        )
    )
    word_budget = settings.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap_order = [F.expr("source_size / weight"), "stratum"]
    totals_df = add_running_totals(
        sources.filter("weight > 0"), ["source_size", "weight"], cap_order
    )
    remaining = word_budget - settings.max_epochs * F.expr(
        "source_size_running - source_size"
    )
    level = totals_df.agg(
        F.max(
            remaining / F.expr("greatest(weight_total - weight_running, 0D) + weight")
        )
    ).first()[0]
    target = F.least(
        F.col("source_size") * float(settings.max_epochs),
        F.expr("coalesce(weight, 0D)") * (level or 0.0),
    )
    return sources.withColumn("target", target).selectExpr(
        "stratum",
        "n_rows",
        "source_size",
        "target",
        "target / greatest(source_size, 1) AS rate",
    )


def _round_hierarchically(
    fractional_df: DataFrame, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Round ``copies`` to integers by tree reduction. ``node`` indexes up to ``max_source_rows`` rows per source."""
    is_integer = F.expr("copies = floor(copies)")
    resolved_dfs = []
    while max_source_rows > 1:
        parents = fractional_df.withColumn("node", F.expr(f"node DIV {fan_in}"))
        rounded_df = materialise(
            parents.groupBy("stratum", "node").applyInArrow(
                _round_node_copies, parents.schema
            )
        )
        resolved_dfs.append(rounded_df.filter(is_integer))
        fractional_df = rounded_df.filter(~is_integer)
        max_source_rows = -(-max_source_rows // fan_in)
    return reduce(DataFrame.union, resolved_dfs, fractional_df).selectExpr(
        "row_id", "stratum", "bigint(rint(copies)) AS copies"
    )


def _round_node_copies(node: pa.Table) -> pa.Table:
    node = node.sort_by("draw")
    draws = node["draw"].to_numpy()
    rng = np.random.default_rng([len(draws), int(mix_hash64(draws).sum())])
    copies = pivotal_round(node["copies"].to_numpy(), node["size"].to_numpy(), rng)
    return node.set_column(
        node.schema.get_field_index("copies"), node.field("copies"), pa.array(copies)
    )


def pivotal_round(
    copies: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one of ``copies``, preserving each expected value and the sum weighted by ``sizes``."""
    fractions, integer_parts = np.modf(copies)
    while len(unrounded := np.flatnonzero((fractions > 0) & (fractions < 1))) > 1:
        pairs = unrounded[: len(unrounded) // 2 * 2].reshape(-1, 2).T
        mass = sizes[pairs] * fractions[pairs]
        headroom = sizes[pairs] * (1 - fractions[pairs])
        to_first, to_second = np.minimum(headroom, mass[::-1])
        first_gains = rng.random(pairs.shape[1]) * (to_first + to_second) < to_second
        delta = np.where(first_gains, to_first, -to_second)
        updated = (mass + [delta, -delta]) / sizes[pairs]
        fractions[pairs] = np.where(
            np.abs(updated - np.rint(updated)) < _INTEGER_TOLERANCE,
            np.rint(updated),
            updated,
        )
    return integer_parts + fractions
