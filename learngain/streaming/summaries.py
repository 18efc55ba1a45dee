"""Streaming aggregates that are updated incrementally as sheet rows arrive.

Spark keeps a few counters per key and partially aggregates rows before the shuffle, so hot keys
cost no more than other keys. Each micro-batch writes only the keys that it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learngain.functions.numbers import percent_of_rows, round2
from learngain.operators.grouping import per_enrolment
from learngain.operators.ratings import assign_groups
from learngain.operators.responses import (
    is_agreement,
    normalise_responses,
    filter_responses,
)
from learngain.operators.scores import final_score, knowledge_summary, with_outcomes
from learngain.schemas import ATTEMPT_KEY
from learngain.settings import DEFAULTS, Settings
from learngain.sinks.commits import KeyedTable
from learngain.streaming.batches import start_stream


class StreamingAggregateTable:
    """A streaming aggregate materialised as a keyed table."""

    def __init__(
        self, aggregate_df: DataFrame, key: Sequence[str], folder: str
    ) -> None:
        self._figures = aggregate_df
        self._folder = folder
        self._table = KeyedTable(
            aggregate_df.sparkSession, folder, aggregate_df.schema, key
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream; see :func:`learngain.streaming.batches.start_stream`."""
        return start_stream(self._figures, self._store_batch, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the stored aggregate as of the last committed batch."""
        return self._table.read()

    def catch_up(self) -> DataFrame:
        """Process all available rows, then return the result of :meth:`read`."""
        self.start().awaitTermination()
        return self.read()

    def _store_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self._table.last_commit()
        if last_batch_id is None or last_batch_id < batch_id:
            self._table.apply(batch_id, updates_df)
        elif last_batch_id == batch_id:
            # Already committed before a restart. The batch must still run so that Spark can rebuild its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            raise ValueError(
                f"The table in {self._folder} is ahead of its stream; rebuild it in a new folder."
            )


def live_attempt_summary(
    rows: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamingAggregateTable:
    """Build a streaming table of score summaries per attempt."""
    return StreamingAggregateTable(
        knowledge_summary(normalise_responses(rows, settings)), ATTEMPT_KEY, folder
    )


def live_score_change(
    rows: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamingAggregateTable:
    """Build a streaming table of score changes for enrolments with both scores, regardless of arrival order."""
    key = ["player", "session"]
    score_changes_df = (
        per_enrolment(normalise_responses(rows, settings), final_score)
        .transform(with_outcomes, settings)
        .filter("score_change IS NOT NULL")
        .select(
            *key,
            "final_score_pre",
            "final_score_post",
            "score_change",
            "improved_flag",
            "meets_target_after",
        )
    )
    return StreamingAggregateTable(score_changes_df, key, folder)


def live_likert_metrics(
    rows: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamingAggregateTable:
    """Build a streaming table of mean rating and percent agreement per test and keyword group."""
    key = ["session", "timepoint", "group_id"]
    metrics_df = (
        filter_responses(normalise_responses(rows, settings), kind="rating")
        .transform(assign_groups, settings.keyword_groups)
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS n_ratings"),
            round2(F.avg("likert_score")).alias("avg_rating"),
            percent_of_rows(is_agreement(settings)).alias("pct_agree"),
        )
    )
    return StreamingAggregateTable(metrics_df, key, folder)


def live_weekly_topic_accuracy(
    rows: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamingAggregateTable:
    """Build a streaming table of percent correct per export week, timepoint and topic.

    Rows that arrive more than 24 hours after export are counted as late and still update their export week.
    """
    key = ["week_start", "timepoint", "topic"]
    metrics_df = (
        filter_responses(
            normalise_responses(rows, settings, keep=["exported_at", "landed_at"]),
            kind="knowledge",
        )
        .withColumn("week_start", F.trunc(F.col("exported_at").cast("date"), "week"))
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS n_answers"),
            F.expr("count_if(landed_at > exported_at + INTERVAL 24 HOURS) AS n_late"),
            percent_of_rows(F.col("is_correct")).alias("pct_correct"),
        )
    )
    return StreamingAggregateTable(metrics_df, key, folder)
