"""Incremental updates to stored sheet rows and the derived attempt summary when workbooks are re-exported."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import LookupTable
from learngain.operators.responses import normalise_responses, tag_exports
from learngain.operators.scores import knowledge_summary
from learngain.schemas import (
    ATTEMPT_KEY,
    ATTEMPT_SUMMARY_SCHEMA,
    DELIVERED_ROWS_SCHEMA,
    ROW_KEY,
    build_schema,
)
from learngain.settings import DEFAULTS, Settings
from learngain.sinks.commits import CommitLog, KeyedTable

_VERSION_KEY = ("source_file", "delivery_id")
_VERSION_ROW_KEY = (*_VERSION_KEY, "source_row")
_ROWS_SCHEMA = StructType([*DELIVERED_ROWS_SCHEMA, *build_schema(test=StringType())])
_RESOLVED_ROWS_SCHEMA = StructType(
    [*_ROWS_SCHEMA, *build_schema(standing=StringType())]
)
_VERSIONS_SCHEMA = StructType(
    [
        *[_ROWS_SCHEMA[name] for name in (*_VERSION_KEY, "test", "exported_at")],
        *build_schema(merged_in=LongType()),
    ]
)
_REPORTED_MEASURES = ("final_score", "total_questions", "num_correct")


class SheetStore:
    """A merge-on-read store of sheet rows that exposes only the latest version of each file.

    A version is one delivery of a file, or the file's original rows, whose ``delivery_id`` is null. The
    latest version is the one exported last, with ties broken by the greatest ``delivery_id``.

    A merge writes the new rows first and then commits their versions. That second write switches all files
    atomically, so none is ever partially replaced. Reads combine the last snapshot with the files delivered since.
    A new snapshot is written when those become too many to broadcast, so reads never shuffle the store. Snapshots
    keep superseded versions in a separate partition, which is read only if late rows make one of them the latest.

    Rows are partitioned by ``test`` (session and timepoint), so always open a store with the same settings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder = folder
        self.settings = settings
        self._rows = CommitLog(spark, f"{folder}/rows", _ROWS_SCHEMA, ["test"], ROW_KEY)
        self._snapshots = CommitLog(
            spark,
            f"{folder}/snapshots",
            _RESOLVED_ROWS_SCHEMA,
            ["standing", "test"],
            ROW_KEY,
        )
        self._versions = CommitLog(spark, f"{folder}/versions", _VERSIONS_SCHEMA)

    def last_commit(self) -> int:
        """Return the number of committed merges, counting the initial load as one."""
        return self._versions.last()

    def start_with(self, sheet_rows: DataFrame) -> None:
        """Initialise the store with the original rows, one version per file. Does nothing if already initialised."""
        if not self.last_commit():
            self._snapshots.write(
                self._with_test(sheet_rows).withColumn("standing", F.lit("won")),
                1,
                label=1,
            )
            self._finish_start()

    def merge(self, deliveries: DataFrame) -> None:
        """Merge delivered rows idempotently. Rows may arrive out of order or be split across batches."""
        self._finish_start()
        commit = self.last_commit() + 1
        self._rows.write(
            self._unseen(
                self._with_test(deliveries.dropDuplicates(list(_VERSION_ROW_KEY)))
            ),
            commit,
        )
        written_rows = self._rows.read(commit, after=commit - 1)
        if not written_rows.isEmpty():
            self._list_versions(written_rows, commit)
            self._rows.pack(commit)
            self._versions.pack(commit)
            if not self._recent_winners().fits_broadcast:
                self.compact()

    def compact(self) -> None:
        """Compact the store into a new snapshot. If interrupted, the previous snapshot stays in use."""
        if self._n_settled() < self.last_commit():
            resolved_rows = self._judged(
                self._stored_rows(with_losers=True), self._recent_winners()
            )
            self._snapshots.write(
                resolved_rows, self._snapshots.last() + 1, label=self.last_commit()
            )

    def read(self, tests: Collection[str] | None = None) -> DataFrame:
        """Read the rows of each file's latest version, optionally limited to the ``tests`` partitions."""
        if self._n_settled() >= self.last_commit():
            return self._stored_rows(tests).select(*DELIVERED_ROWS_SCHEMA.names)
        latest_versions = self._recent_winners()
        rows = self._stored_rows(
            tests,
            with_losers=not latest_versions.table.filter("winner.straddles").isEmpty(),
        )
        return (
            self._judged(rows, latest_versions)
            .filter("standing = 'won'")
            .select(*DELIVERED_ROWS_SCHEMA.names)
        )

    def touched_after(self, commit: int) -> tuple[list[str], DataFrame]:
        """Return the tests and rows of the files delivered after ``commit``, including superseded versions."""
        files = LookupTable.of(
            self._versions.read(self.last_commit(), commit)
            .select("source_file", "test")
            .distinct()
        )
        (tests,) = files.table.agg(F.collect_set("test")).first()
        rows = self._stored_rows(tests, with_losers=True)
        return tests, files.join_onto(
            rows, ["source_file"], _VERSION_ROW_KEY, "left_semi"
        )

    def _with_test(self, rows: DataFrame) -> DataFrame:
        test_column = F.expr(
            "coalesce(concat(session, '-', timepoint), 'unknown') AS test"
        )
        return tag_exports(rows.to(DELIVERED_ROWS_SCHEMA), self.settings).select(
            *DELIVERED_ROWS_SCHEMA.names, test_column
        )

    def _finish_start(self) -> None:
        """Commit the initial snapshot's versions if they are missing.

        The original rows are visible as soon as they are written, even if the load was interrupted before this step.
        """
        if self._snapshots.is_finished(1) and not self._versions.is_finished(1):
            self._list_versions(self._snapshots.read(1), 1)

    def _list_versions(self, rows: DataFrame, commit: int) -> None:
        versions = rows.groupBy(*_VERSION_KEY, "test").agg(
            F.max("exported_at").alias("exported_at")
        )
        self._versions.write(
            versions.withColumn("merged_in", F.lit(commit).cast("bigint")), commit
        )

    def _n_settled(self) -> int:
        """Return the number of merges included in the last snapshot."""
        snapshot_id = self._snapshots.last()
        return self._snapshots.label(snapshot_id) if snapshot_id else 0

    def _stored_rows(
        self,
        tests: Collection[str] | None = None,
        with_losers: bool = False,
        after: int = 0,
    ) -> DataFrame:
        """Read the last snapshot and later merges, skipping any that cover no commit later than ``after``."""
        snapshot_id = self._snapshots.last()
        n_compacted = self._n_settled()
        snapshot_rows = self._snapshots.read(
            snapshot_id, after=snapshot_id - 1 if n_compacted > after else snapshot_id
        )
        recent_rows = self._rows.read(self.last_commit(), after=max(n_compacted, after))
        rows = (
            snapshot_rows if with_losers else snapshot_rows.filter("standing = 'won'")
        ).unionByName(recent_rows, True)
        return rows if tests is None else rows.filter(F.col("test").isin(list(tests)))

    def _recent_winners(self) -> LookupTable:
        """Return the latest version (``winner``) of each file delivered since the last snapshot.

        A null ``delivery_id`` sorts first, so it has the lowest priority in a tie.
        """
        n_compacted = self._n_settled()
        versions = self._versions.read(self.last_commit())
        recent_versions = self._versions.read(self.last_commit(), after=n_compacted)
        spans_snapshot = F.expr(
            f"min(merged_in) <= {n_compacted} AND max(merged_in) > {n_compacted} AS straddles"
        )
        return LookupTable.of(
            versions.join(recent_versions, "source_file", "left_semi")
            .groupBy(*_VERSION_KEY)
            .agg(F.max("exported_at").alias("exported_at"), spans_snapshot)
            .groupBy("source_file")
            .agg(
                F.max(F.struct("exported_at", "delivery_id", "straddles")).alias(
                    "winner"
                )
            )
        )

    def _judged(self, rows: DataFrame, latest_versions: LookupTable) -> DataFrame:
        status = F.expr(
            "if(winner IS NULL, standing, if(delivery_id <=> winner.delivery_id, 'won', 'lost'))"
        )
        return latest_versions.join_onto(
            rows, ["source_file"], _VERSION_ROW_KEY, "left"
        ).withColumn("standing", status)

    def _unseen(self, deliveries: DataFrame) -> DataFrame:
        """Deduplicate delivered rows against the store.

        Only partitions containing part of these deliveries are scanned, starting from the first merge that did.
        """
        if not self.last_commit():
            return deliveries
        incoming = deliveries.select(*_VERSION_KEY).distinct()
        known_versions = LookupTable.of(
            self._versions.read(self.last_commit()).join(
                incoming, list(_VERSION_KEY), "left_semi"
            )
        )
        tests, first_merge = known_versions.table.agg(
            F.collect_set("test"), F.min("merged_in")
        ).first()
        if not tests:
            return deliveries
        candidate_keys = self._stored_rows(
            tests, with_losers=True, after=first_merge - 1
        ).select(*_VERSION_ROW_KEY)
        existing_keys = known_versions.join_onto(
            candidate_keys, _VERSION_KEY, _VERSION_ROW_KEY, "left_semi"
        )
        return deliveries.join(existing_keys, list(_VERSION_ROW_KEY), "left_anti")


def attempt_summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the attempt summary table in ``folder``, which need not exist yet."""
    return KeyedTable(spark, folder, ATTEMPT_SUMMARY_SCHEMA, ATTEMPT_KEY)


def refresh_attempt_summary(store: SheetStore, summary: KeyedTable) -> DataFrame:
    """Incrementally refresh the summary from the store, and return the attempts whose results changed.

    Only attempts with a row in any version of a newly delivered file are rescored, using all their files, and
    only their test partitions are read. The summary reuses the store's commit numbers, so the refresh is
    idempotent.
    """
    previous_summary = summary.read()
    summary_commit = summary.last_commit() or 0
    store_commit = store.last_commit()
    if summary_commit == store_commit:
        return diff_attempts(previous_summary, previous_summary).limit(0)
    if not summary_commit:
        summary.apply(
            store_commit,
            knowledge_summary(normalise_responses(store.read(), store.settings)),
        )
        return diff_attempts(previous_summary, summary.read())

    tests, affected_rows = store.touched_after(summary_commit)
    affected_keys = LookupTable.of(
        normalise_responses(affected_rows, store.settings)
        .select(*ATTEMPT_KEY)
        .dropna()
        .distinct()
    )
    responses = normalise_responses(store.read(tests), store.settings)
    old = affected_keys.join_onto(
        previous_summary, ATTEMPT_KEY, spread_by=ATTEMPT_KEY, how="left_semi"
    )
    new = materialise(
        knowledge_summary(
            affected_keys.join_onto(
                responses, ATTEMPT_KEY, spread_by=ROW_KEY, how="left_semi"
            )
        )
    )
    summary.apply(
        store_commit, upserts=new, deletes=old.join(new, list(ATTEMPT_KEY), "left_anti")
    )
    return diff_attempts(old, new)


def diff_attempts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two summaries and return the attempts that were inserted, deleted or had their score or counts updated."""

    def select_with_suffix(summary: DataFrame, suffix: str) -> DataFrame:
        return summary.selectExpr(
            *ATTEMPT_KEY,
            *[f"{measure} AS {measure}_{suffix}" for measure in _REPORTED_MEASURES],
        )

    is_unchanged = reduce(
        and_,
        [
            F.equal_null(f"{measure}_old", f"{measure}_new")
            for measure in _REPORTED_MEASURES
        ],
    )
    change_type = (
        F.when(F.isnull("total_questions_old"), "insert")
        .when(F.isnull("total_questions_new"), "delete")
        .otherwise("update")
    )
    return (
        select_with_suffix(old, "old")
        .join(select_with_suffix(new, "new"), list(ATTEMPT_KEY), "full")
        .filter(~is_unchanged)
        .select(
            "player",
            "session",
            "timepoint",
            change_type.alias("change"),
            *[
                f"{measure}_{suffix}"
                for measure in _REPORTED_MEASURES
                for suffix in ("old", "new")
            ],
        )
    )
