"""Parquet tables updated through atomic, numbered commits, so an interrupted job never exposes a partial write.

Each commit is written to a ``commit=<n>`` folder and becomes visible once Spark writes its ``_SUCCESS`` marker. An
incomplete folder is ignored by readers and overwritten on retry. Commits are numbered from 1 without gaps, so the
latest is found by binary search with no directory listing. A table must have only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from learngain.distributed import filesystem
from learngain.schemas import build_schema

FAN_IN = 8


class CommitLog:
    """An append-only log of a table's commit folders, each optionally partitioned and sorted.

    ``span=<k>/commit=<n>`` holds the rows of the k commits ending at n. Every ``FAN_IN`` folders are compacted into
    one folder of the next span, so both the folders opened per read and the rewrites per row grow logarithmically
    with the number of commits. Interrupted compaction loses no data: readers fall back to the smaller folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = list(partition_by)
        self._order = [*partition_by, *sort_by]

    def is_finished(self, commit: int, span: int = 1) -> bool:
        """Return whether a commit folder has its ``_SUCCESS`` marker."""
        return filesystem.exists(self._spark, f"{self._folder(commit, span)}/_SUCCESS")

    def last(self) -> int:
        """Return the latest completed commit number, or 0 if there is none."""
        upper = 1
        while self.is_finished(upper):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda commit: not self.is_finished(commit),
        )

    def write(self, df: DataFrame, commit: int, label: int | None = None) -> None:
        """Write ``df`` as the given commit. ``label`` is an optional caller-defined integer stored with it."""
        if label is not None:
            filesystem.write_text(
                self._spark, f"{self._path}/_labels/{commit}", str(label)
            )
        self._write(df, commit, span=1)

    def label(self, commit: int) -> int:
        """Return the label stored with a completed commit."""
        return int(filesystem.read_text(self._spark, f"{self._path}/_labels/{commit}"))

    def pack(self, commit: int) -> None:
        """Compact every span that ends at this commit. Call this only once the commit is final."""
        span = FAN_IN
        while commit % span == 0:
            self._write(self.read(commit, after=commit - span), commit, span)
            span *= FAN_IN

    def read(self, end: int, after: int = 0) -> DataFrame:
        """Read the commits in ``(after, end]``. The ``commit`` column is the last commit in each row's folder."""
        folders = []
        while end > max(after, 0):
            span = 1
            while end % (span * FAN_IN) == 0:
                span *= FAN_IN
            while span > 1 and not (
                end - span >= after and self.is_finished(end, span)
            ):
                span //= FAN_IN
            folders.append(self._folder(end, span))
            end -= span
        reader = self._spark.read.schema(
            StructType(
                [*self._schema, *build_schema(span=LongType(), commit=LongType())]
            )
        )
        if folders:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*folders).select(*self._schema.names, "commit")

    def _write(self, df: DataFrame, commit: int, span: int) -> None:
        df = df.select(*self._schema.names)
        if self._partition_by or span > 1:
            df = df.hint("rebalance", *self._partition_by)
        if self._order:
            df = df.sortWithinPartitions(*self._order)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            self._folder(commit, span), mode="overwrite", partitionBy=self._partition_by
        )

    def _folder(self, commit: int, span: int) -> str:
        return f"{self._path}/span={span}/commit={commit}"


class KeyedTable:
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    Reads merge the latest snapshot with subsequent changes. A new snapshot is written every ``snapshot_every``
    changes to limit read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        log_schema = StructType([*schema, *build_schema(deleted=BooleanType())])
        self._changes = CommitLog(spark, f"{path}/changes", log_schema)
        self._snapshots = CommitLog(spark, f"{path}/snapshots", log_schema)
        self._columns = schema.names
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def last_commit(self) -> int | None:
        """Return the caller-supplied commit number of the latest change, or ``None`` for a new table."""
        version = self._changes.last()
        return self._changes.label(version) if version else None

    def apply(
        self, commit: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Atomically insert or replace the rows in ``upserts`` and delete the other keys listed in ``deletes``.

        ``commit`` is a caller-supplied number for the change, such as a batch ID, and need not be consecutive.
        """
        changes = upserts.withColumn("deleted", F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self._key, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = self._changes.last() + 1
        self._changes.write(changes, version, label=commit)
        snapshot, base_version = self._last_snapshot()
        if version - base_version >= self._snapshot_every:
            self._snapshots.write(
                self.read().withColumn("deleted", F.lit(False)),
                snapshot + 1,
                label=version,
            )

    def read(self) -> DataFrame:
        """Read the current version of the table. Later changes do not affect the returned DataFrame."""
        (snapshot, base_version), version = self._last_snapshot(), self._changes.last()
        df = (
            self._snapshots.read(snapshot, after=snapshot - 1)
            if snapshot
            else self._changes.read(min(version, 1))
        )
        if version > base_version:
            changes = self._changes.read(version, after=base_version)
            key_window = Window.partitionBy(*self._key).orderBy(F.desc("commit"))
            latest_changes = (
                changes.withColumn("age", F.row_number().over(key_window))
                .filter("age = 1")
                .drop("age")
            )
            df = df.join(changes, self._key, "left_anti").unionByName(latest_changes)
        return df.filter("NOT deleted").select(*self._columns)

    def _last_snapshot(self) -> tuple[int, int]:
        """Return the latest snapshot number and how many changes it covers.

        Until a snapshot exists, the first change serves as the base snapshot.
        """
        snapshot = self._snapshots.last()
        return snapshot, self._snapshots.label(snapshot) if snapshot else 1
