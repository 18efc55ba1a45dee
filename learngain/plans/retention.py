"""Data retention: redact PII for players inactive since a cutoff, keeping their responses for statistics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learngain.distributed import filesystem
from learngain.distributed.concurrency import run_concurrently
from learngain.distributed.lookup import LookupTable
from learngain.operators.privacy import get_active_players, redact_expired_pii
from learngain.operators.scores import knowledge_summary
from learngain.schemas import ATTEMPT_KEY, RESPONSES_SCHEMA
from learngain.sinks.files import write_table


@dataclass(frozen=True)
class PersonalDataStore:
    """A folder holding the two tables that contain PII: ``responses`` and ``attempts``."""

    spark: SparkSession
    folder: str

    def start_with(self, responses: DataFrame) -> None:
        """Initialise the store with responses, which must include ``exported_at``, and their attempt summary."""
        dated_responses = responses.select(
            *RESPONSES_SCHEMA.names, "exported_at", F.lit(False).alias("expired")
        )
        self._write(dated_responses, knowledge_summary(responses))

    def responses(self) -> DataFrame:
        """Read the stored responses, including ``exported_at`` and ``expired``."""
        return self.spark.read.parquet(f"{self.folder}/responses")

    def attempts(self) -> DataFrame:
        """Read the stored attempt summary."""
        return self.spark.read.parquet(f"{self.folder}/attempts")

    def expire_into(self, output_folder: str, cutoff: datetime) -> PersonalDataStore:
        """Write both tables to another folder, removing PII for players inactive since ``cutoff``.

        All responses are kept, redacted by :func:`redact_expired_pii`, and inactive players' attempts are dropped.
        The operation is idempotent for a given cutoff. The source tables are not modified, so a failed run is safe
        to retry. They still contain the PII: erasure is only complete once their owner deletes the source folder.
        """
        source, target = (
            f"{filesystem.qualify_path(self.spark, path)}/"
            for path in (self.folder, output_folder)
        )
        if source.startswith(target) or target.startswith(source):
            raise ValueError(
                f"The output folder {output_folder} must lie apart from the tables in {self.folder}."
            )
        responses = self.responses()
        # Look up active players rather than expired ones so that redacted names never reach the scratch tables.
        active_players = LookupTable.of(get_active_players(responses, cutoff))
        attempts = active_players.join_onto(
            self.attempts(), ["player"], spread_by=ATTEMPT_KEY, how="left_semi"
        )
        redacted_store = PersonalDataStore(self.spark, output_folder)
        redacted_store._write(
            redact_expired_pii(responses, active_players, cutoff), attempts
        )
        return redacted_store

    def _write(self, responses: DataFrame, attempts: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: write_table(responses, f"{self.folder}/responses"),
            lambda: write_table(attempts, f"{self.folder}/attempts"),
        )
