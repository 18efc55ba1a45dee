"""Join a lookup table with unique keys to a larger table whose join keys may be heavily skewed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise, new_scratch_path
from learngain.distributed.filesystem import size_in_bytes

SHARD, N_SHARDS = "_shard", "_n_shards"
ROWS_PER_SHARD = 10_000
_MAX_SHARDS_PER_KEY = 100_000

# Only the most frequent keys are salted. Any key beyond this limit has less than 1/200,000 of the rows.
_MAX_SALTED_KEYS = 200_000

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?[0-9]+)([kmgt]?)b?", threshold).groups()
    return int(amount) * _BYTE_UNITS[unit]


@dataclass(frozen=True)
class LookupTable:
    """A materialised lookup table that uses a broadcast join if small enough and a salted join otherwise."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Write ``df`` to the checkpoint directory and check its size against the broadcast threshold."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "lookup")
        # Dictionary encoding would make repeated strings look far smaller than they are in memory.
        df.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="snappy"
        )
        materialised = spark.read.schema(df.schema).parquet(path)
        return cls(materialised, size_in_bytes(spark, path) <= broadcast_limit(spark))

    def select(self, *columns: Column | str) -> LookupTable:
        """Return a projection of this lookup table, backed by the same stored data."""
        return replace(self, table=self.table.select(*columns))

    def join_onto(
        self,
        df: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Return the equivalent of ``df.join(self.table, on, how)`` for an inner, left, semi or anti join.

        The salt is derived from the ``spread_by`` columns of ``df``, which should distinguish rows that share a key.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), list(on), how)
        return SaltedJoin(df, on).join(df, self.table, spread_by, how)


class SaltedJoin:
    """A salted shuffle join that splits each hot key of ``df`` into shards in proportion to its row count."""

    def __init__(
        self, df: DataFrame, on: Sequence[str], rows_per_shard: int | None = None
    ) -> None:
        self._on = list(on)
        self._key_hash = F.xxhash64(*on)
        n_shards_sql = f"least(ceil(count(*) / {rows_per_shard or ROWS_PER_SHARD}), {_MAX_SHARDS_PER_KEY})"
        self._busy_keys = materialise(
            df.groupBy(self._key_hash.alias("_key_hash"))
            .agg(F.expr(n_shards_sql).alias(N_SHARDS))
            .filter(F.col(N_SHARDS) > 1)
            .orderBy(F.desc(N_SHARDS), "_key_hash")
            .limit(_MAX_SALTED_KEYS)
        )
        self._any_busy = not self._busy_keys.isEmpty()

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join a lookup table with unique keys to the original DataFrame, or any subset of it, on salted keys."""
        replicated = self.repeat(lookup).hint("merge")
        return (
            self.spread(df, spread_by)
            .join(replicated, [*self._on, *extra_keys, SHARD], how)
            .drop(SHARD)
        )

    def spread(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's shards. A hash-based salt keeps task retries deterministic."""
        return self._with_shard(df, F.pmod(F.xxhash64(*spread_by), F.col(N_SHARDS)))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row to all of its key's shards."""
        return self._with_shard(
            lookup, F.expr(f"explode(sequence(0L, {N_SHARDS} - 1))")
        )

    def counted(self, df: DataFrame) -> DataFrame:
        """Add an ``N_SHARDS`` column with the shard count for each row's key."""
        if not self._any_busy:
            return df.withColumn(N_SHARDS, F.lit(1).cast("bigint"))
        joined = df.join(
            F.broadcast(self._busy_keys), self._key_hash == F.col("_key_hash"), "left"
        )
        return joined.drop("_key_hash").fillna(1, [N_SHARDS])

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        return self.counted(df).select(*df.columns, shard.alias(SHARD))
