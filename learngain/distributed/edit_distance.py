"""Find all text pairs at edit distance 1 or 2 without a cross join.

Split the shorter text of such a pair into equal segments. Each edit falls in one segment, so the texts
match everywhere outside two segments. Each text is therefore bucketed by the blocking keys formed by
masking two segments, and only texts that share a bucket are compared.

Questions generated from one template are mostly identical and cause bucket skew. An oversized bucket
is not compared: its two masked segments are subdivided and its texts rebucketed, until buckets are
small or segments are single characters. This misses no pairs and keeps the cost close to linear.
Any bucket that is still large contains near-duplicate texts and is compared block by block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.concurrency import spread_out
from learngain.distributed.lookup import LookupTable
from learngain.distributed.tiles import TILE_KEYS, tile_groups
from learngain.functions.text import text_id

MAX_DISTANCE = 2

# Initial number of segments per text, and the subdivision factor for oversized buckets.
_FIRST_PARTS, _LATER_PARTS = 6, 3

# Length changes that the first and second edit can apply to the shorter text of a pair. Each text is
# bucketed once per combination; the (0, 0) entry is the anchor, which represents the shorter text itself.
_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (0, 1), (1, 0), (1, 1))
_IS_ANCHOR = "first_growth = 0 AND second_growth = 0"


def find_similar_pairs(texts: DataFrame, bucket_size: int = 32) -> DataFrame:
    """Return similar pairs ``text_a < text_b`` and their ``distance``. ``text`` must be distinct and non-null.

    ``bucket_size`` only controls when a bucket is subdivided or split into blocks; it does not affect the result.
    """
    texts_with_ids = materialise(
        spread_out(texts).select("text", text_id("text").alias("text_id"))
    )

    def prefix_columns(prefix: str) -> DataFrame:
        return texts_with_ids.selectExpr(
            f"text_id AS {prefix}_id", f"text AS {prefix}_text"
        )

    return (
        _generate_candidate_pairs(_build_tiled_entries(texts_with_ids, bucket_size))
        .join(prefix_columns("left"), "left_id")
        .join(prefix_columns("right"), "right_id")
        .select(
            F.least("left_text", "right_text").alias("text_a"),
            F.greatest("left_text", "right_text").alias("text_b"),
            F.levenshtein("left_text", "right_text", MAX_DISTANCE).alias("distance"),
        )
        .filter("distance > 0")
    )


def _build_tiled_entries(texts_with_ids: DataFrame, bucket_size: int) -> DataFrame:
    """Bucket the texts, subdivide oversized buckets, and return one row per text, final bucket and tile."""
    deltas_sql = ", ".join(f"struct{delta}" for delta in _LENGTH_DELTAS)
    pending = texts_with_ids.selectExpr(
        "*",
        "0 AS first_cut",
        "0 AS second_cut",
        f"inline(array({deltas_sql})) AS (first_growth, second_growth)",
    )
    n_segments, leaf_dfs = 1, []
    while True:
        n_parts = _LATER_PARTS if leaf_dfs else _FIRST_PARTS
        n_segments *= n_parts
        entries = materialise(
            _assign_buckets(_subdivide_segments(pending, n_parts), n_segments)
        )
        oversized_buckets = LookupTable.of(
            entries.filter(F.col("anchor_length") > n_segments)
            .groupBy("bucket")
            .agg(
                F.count("*").alias("n_entries"),
                F.expr(f"any({_IS_ANCHOR}) AS has_anchor"),
            )
            .filter(F.col("n_entries") > bucket_size)
        )
        leaf_dfs.append(
            oversized_buckets.join_onto(
                entries, ["bucket"], spread_by=["text_id"], how="left_anti"
            )
        )
        if oversized_buckets.table.filter("has_anchor").isEmpty():
            break
        to_rebucket = oversized_buckets.join_onto(
            entries, ["bucket"], spread_by=["text_id"]
        ).filter("has_anchor")
        pending = spread_out(to_rebucket.join(texts_with_ids, "text_id"))
    bucketed = (
        reduce(DataFrame.union, leaf_dfs)
        .groupBy("bucket", "text_id")
        .agg(F.expr(f"any({_IS_ANCHOR}) AS is_anchor"))
    )
    return tile_groups(materialise(bucketed), ["bucket"], ["text_id"], bucket_size)


def _subdivide_segments(entries: DataFrame, n_parts: int) -> DataFrame:
    """Explode each pair of masked segments into all ordered pairs of their subsegments."""
    for segment_col in ("first_cut", "second_cut"):
        subsegments_sql = (
            f"sequence({segment_col} * {n_parts}, ({segment_col} + 1) * {n_parts} - 1)"
        )
        entries = entries.withColumn(segment_col, F.explode(F.expr(subsegments_sql)))
    return entries.filter("first_cut <= second_cut")


def _assign_buckets(entries: DataFrame, n_segments: int) -> DataFrame:
    """Hash the text outside the two masked segments, using offsets based on the anchor's length."""

    def build_offset_sql(segment: str) -> str:
        return f"int(bigint({segment}) * anchor_length DIV {n_segments})"

    first_start = build_offset_sql("first_cut")
    first_end = build_offset_sql("first_cut + 1")
    second_start = build_offset_sql("second_cut")
    second_end = build_offset_sql("second_cut + 1")
    prefix = f"substr(text, 1, {first_start})"
    middle = (
        f"substr(text, {first_end} + first_growth + 1, {second_start} - {first_end})"
    )
    suffix = f"right(text, anchor_length - {second_end})"
    return (
        entries.withColumn(
            "anchor_length", F.expr("length(text) - first_growth - second_growth")
        )
        .filter(
            f"anchor_length = 0 OR ({first_start} < {first_end} AND {second_start} < {second_end})"
        )
        .selectExpr(
            f"xxhash64(anchor_length, first_cut, second_cut, {prefix}, {middle}, {suffix}) AS bucket",
            "text_id",
            "anchor_length",
            "first_cut",
            "second_cut",
            "first_growth",
            "second_growth",
        )
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return distinct anchor-text pairs that share a bucket. The merge hint guards against size underestimates."""
    join_keys = ["bucket", *TILE_KEYS]
    anchors = entries.filter("is_anchor").selectExpr(
        *join_keys, "text_id AS anchor_id", "block AS anchor_block"
    )
    return (
        entries.join(anchors.hint("merge"), join_keys)
        .filter(
            "(block != anchor_block OR low_block = high_block) AND (NOT is_anchor OR anchor_id < text_id)"
        )
        .selectExpr(
            "least(anchor_id, text_id) AS left_id",
            "greatest(anchor_id, text_id) AS right_id",
        )
        .distinct()
    )
