"""Compute ranks and running totals without sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise


def number_few(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add an ascending, 1-based ``position`` and the row count ``n_listed`` to a DataFrame of bounded size."""
    entry = F.struct(
        F.struct(*order_by).alias("sort_key"), F.struct(*rows.columns).alias("row")
    )
    return (
        rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.size("entries").alias("n_listed"), F.posexplode("entries.row"))
        .selectExpr("col.*", "pos + 1 AS position", "n_listed")
    )


def get_top_n_rows(
    rows: DataFrame, n: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, overall or ``per`` group, with a 1-based ``position``.

    Spark pushes the limit below the shuffle, so each task emits at most ``n`` rows per group.
    """
    if not per:
        return number_few(rows.orderBy(*order_by).limit(n), order_by).drop("n_listed")
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def add_running_totals(
    rows: DataFrame,
    count_cols: Sequence[str],
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum ``<col>_running`` and a group total ``<col>_total`` for each count column.

    Rows are range-partitioned, so a large group spans several tasks. Sums are computed within each partition
    and then offset by the group's subtotals from other partitions. ``per`` columns must not be null, and
    ``order_by`` must be unique within a group.
    """
    group_keys = list(per) or ["_only_group"]
    local_keys = ["_range", *group_keys]
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    helper_cols = {"_range": F.spark_partition_id(), "_only_group": F.lit(True)}
    partitioned = materialise(
        rows.repartitionByRange(*per, *order_by).withColumns(helper_cols)
    )

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    boundary_offsets = (
        partitioned.groupBy(*local_keys)
        .agg(*[F.sum(col).alias(col) for col in count_cols])
        .select(
            *local_keys,
            F.count("*").over(group_window).alias("_n_ranges"),
            *[
                F.sum(col).over(preceding_window).alias(f"_{col}_earlier")
                for col in count_cols
            ],
            *[
                F.sum(col).over(group_window).alias(f"_{col}_overall")
                for col in count_cols
            ],
        )
        .filter("_n_ranges > 1")
    )

    local_window = Window.partitionBy(*local_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = partitioned.select(
        "*",
        *[
            F.sum(col).over(running_window).alias(f"_{col}_so_far")
            for col in count_cols
        ],
        *[F.sum(col).over(total_window).alias(f"_{col}_here") for col in count_cols],
    )
    return local_sums.join(F.broadcast(boundary_offsets), local_keys, "left").select(
        *rows.columns,
        *[
            F.expr(f"_{col}_so_far + coalesce(_{col}_earlier, 0) AS {col}_running")
            for col in count_cols
        ],
        *[
            F.expr(f"coalesce(_{col}_overall, _{col}_here) AS {col}_total")
            for col in count_cols
        ],
    )
