"""Point-in-time dashboard snapshots, based on the exports received by the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import LookupTable
from learngain.operators.grouping import alias_columns, pivot_by_timepoint
from learngain.operators.responses import normalise_responses, tag_exports
from learngain.operators.scores import final_score, headline_aggregates, with_outcomes
from learngain.schemas import DELIVERED_ROWS_SCHEMA, POST, PRE
from learngain.settings import DEFAULTS, Settings

_VERSION_KEYS = ["source_file", "version"]


def build_dashboard_history(
    originals: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute headline metrics for each month with a file arrival, using the latest file versions as of that month.

    ``n_restated`` counts attempts whose final score changed or was removed since the previous snapshot. Each
    version is scored once, and only its attempt scores are exploded across the months in which it was current.
    """
    rows = originals.to(DELIVERED_ROWS_SCHEMA).union(
        deliveries.to(DELIVERED_ROWS_SCHEMA)
    )
    # Wrap the id in a struct so that the originals' null id matches in joins and sorts first in ties.
    rows = rows.withColumn("version", F.struct("delivery_id"))
    versions = materialise(
        rows.groupBy(*_VERSION_KEYS)
        .agg(
            F.max("exported_at").alias("exported_at"),
            F.expr("left(string(max(landed_at)), 7) AS month"),
        )
        .transform(tag_exports, settings)
    )
    (months,) = versions.agg(F.sort_array(F.collect_set("month"))).first()
    month_array = F.lit(months).cast("array<string>")
    validity_periods = LookupTable.of(
        _compute_validity_periods(
            versions.withColumn("step", F.array_position(month_array, F.col("month"))),
            len(months),
        )
    )

    attempts = (
        normalise_responses(rows, settings, keep=["version"])
        .filter("player IS NOT NULL")
        .groupBy(*_VERSION_KEYS, "player", "session", "timepoint")
        .agg(F.max("total_score").alias("total_score"))
    )
    monthly_metrics = _compute_monthly_metrics(
        validity_periods.join_onto(attempts, _VERSION_KEYS, spread_by=["player"]),
        settings,
    )
    files_by_month = validity_periods.table.select(
        "accepted", F.explode("steps").alias("step")
    ).groupBy("step")
    return (
        files_by_month.agg(F.count_if("accepted").alias("n_files"))
        .join(monthly_metrics.drop("n_restated_next"), "step", "left")
        .join(
            monthly_metrics.selectExpr(
                "step + 1 AS step", "n_restated_next AS n_restated"
            ),
            "step",
            "left",
        )
        .fillna(0, ["n_enrolments", "n_restated"])
        .withColumn("month", F.element_at(month_array, F.expr("int(step)")))
        .select("month", "n_files", *headline_aggregates(), "n_restated")
    )


def _compute_validity_periods(versions: DataFrame, n_months: int) -> DataFrame:
    """Return each file's latest ``version`` as of each delivery month and the month indices (``steps``) it covers."""
    file_window = Window.partitionBy("source_file").orderBy("step")
    return (
        versions.groupBy("source_file", "accepted", "step")
        .agg(F.max(F.struct("exported_at", "version")).alias("newest"))
        .select(
            "source_file",
            "accepted",
            F.max("newest").over(file_window).getField("version").alias("version"),
            F.sequence(
                "step", F.lead("step", default=n_months + 1).over(file_window) - 1
            ).alias("steps"),
        )
    )


def _compute_monthly_metrics(attempts: DataFrame, settings: Settings) -> DataFrame:
    enrolment_window = Window.partitionBy("player", "session").orderBy("step")
    in_next_snapshot = F.lead("step").over(enrolment_window) == F.col("step") + 1
    scores = [F.col(f"final_score_{timepoint}") for timepoint in (PRE, POST)]
    restated_flags = [
        score.isNotNull()
        & ~score.eqNullSafe(
            F.when(in_next_snapshot, F.lead(score).over(enrolment_window))
        )
        for score in scores
    ]
    return materialise(
        attempts.withColumn("step", F.explode("steps"))
        .groupBy("player", "session", "step")
        .agg(*pivot_by_timepoint(final_score))
        .transform(with_outcomes, settings)
        .withColumn("n_restated", sum(flag.cast("int") for flag in restated_flags))
        .groupBy("step")
        .agg(
            *alias_columns(headline_aggregates()),
            F.sum("n_restated").alias("n_restated_next"),
        )
    )
