"""Star schema: a response fact table plus player and question dimensions with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from learngain.distributed.concurrency import run_concurrently
from learngain.distributed.lookup import LookupTable
from learngain.distributed.ranking import add_running_totals
from learngain.operators.responses import classify_topic
from learngain.schemas import RESPONSES_SCHEMA, ROW_KEY, build_schema
from learngain.settings import DEFAULTS, Settings
from learngain.sinks.commits import CommitLog

UNKNOWN_KEY = 0

_MEASURES = (
    "session",
    "timepoint",
    "is_correct",
    "likert_score",
    "score_points",
    "total_score",
    "answer_time_sec",
)
_DIMENSION_SCHEMAS = {
    "player": build_schema(player_key=LongType(), player=StringType()),
    "question": build_schema(
        question_key=LongType(), question=StringType(), topic=StringType()
    ),
}
_FACT_SCHEMA = StructType(
    [
        *[RESPONSES_SCHEMA[name] for name in (*ROW_KEY, *_MEASURES)],
        *build_schema(
            load_run=IntegerType(), player_key=LongType(), question_key=LongType()
        ),
    ]
)


class StarSchema:
    """Fact and dimension tables stored in one folder.

    Each load appends new players and questions first and commits its facts last. A load only becomes visible
    once its facts are committed, so a partially completed load is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._settings = settings
        self._facts = CommitLog(spark, f"{folder}/facts", _FACT_SCHEMA)
        self._dimensions = {
            name: CommitLog(spark, f"{folder}/{name}s", schema)
            for name, schema in _DIMENSION_SCHEMAS.items()
        }

    def load(self, responses: DataFrame, load_run: int) -> None:
        """Append one load of responses. Loads are numbered from 1, and rerunning a committed load is a no-op."""
        last_run = self._facts.last()
        if load_run > last_run + 1:
            raise ValueError(f"Load {load_run} cannot follow load {last_run}.")
        if load_run <= last_run:
            return
        run_concurrently(
            responses.sparkSession,
            lambda: self._extend("player", responses, load_run),
            lambda: self._extend("question", responses, load_run),
        )
        facts = responses.withColumn("load_run", F.lit(load_run))
        for name, dimension in self._dimensions.items():
            key_lookup = LookupTable.of(
                dimension.read(load_run).select(name, f"{name}_key")
            )
            facts = key_lookup.join_onto(
                facts, [name], spread_by=ROW_KEY, how="left"
            ).fillna(UNKNOWN_KEY, [f"{name}_key"])
        self._facts.write(facts, load_run)
        for table in (self._facts, *self._dimensions.values()):
            table.pack(load_run)

    def facts(self) -> DataFrame:
        """Return one row per response, with surrogate keys replacing player, question and topic. Key 0 means null."""
        return self._facts.read(self._facts.last()).drop("commit")

    def dimension(self, name: str) -> DataFrame:
        """Return the 'player' dimension or the 'question' dimension (with topics). Keys are consecutive from 1."""
        return self._dimensions[name].read(self._facts.last()).drop("commit")

    def joined(self) -> DataFrame:
        """Return the fact table joined to both dimensions."""
        df = self.facts()
        for name in _DIMENSION_SCHEMAS:
            df = LookupTable.of(self.dimension(name)).join_onto(
                df, [f"{name}_key"], spread_by=ROW_KEY, how="left"
            )
        dimension_columns = [
            column for schema in _DIMENSION_SCHEMAS.values() for column in schema.names
        ]
        return df.fillna(self._settings.default_topic, ["topic"]).select(
            *ROW_KEY, "load_run", *dimension_columns, *_MEASURES
        )

    def _extend(self, name: str, responses: DataFrame, load_run: int) -> None:
        """Append new values to a dimension, assigning surrogate keys in sorted order after the highest existing key."""
        existing = self._dimensions[name].read(load_run - 1)
        new_values = (
            responses.select(name)
            .dropna()
            .distinct()
            .join(existing.hint("merge"), name, "left_anti")
        )
        numbered = add_running_totals(
            new_values.withColumn("n", F.lit(1)), ["n"], order_by=[name]
        )
        keyed = numbered.withColumn(
            f"{name}_key", F.col("n_running") + existing.count()
        )
        self._dimensions[name].write(
            classify_topic(keyed, self._settings) if name == "question" else keyed,
            load_run,
        )
