"""Pseudonymisation of player names for sharing, and PII redaction after the retention period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.lookup import LookupTable
from learngain.functions.text import pseudonym
from learngain.schemas import ROW_KEY
from learngain.settings import DEFAULTS, Settings

PERSONAL_COLUMNS = ("player", "intended_application", "open_text", "planned_change")


def pseudonymise(
    rows: DataFrame, settings: Settings = DEFAULTS, column: str = "player"
) -> DataFrame:
    """Replace each name with a deterministic pseudonym that is stable across files and runs.

    The hash is unsalted, so anyone with a list of names can re-identify players. Free text is left unchanged.
    """
    return rows.withColumn(column, pseudonym(column, settings.pseudonym_digits))


def pseudonym_collisions(
    responses: DataFrame, lengths: Sequence[int] = (4, 6, 8, 10, 16)
) -> DataFrame:
    """Count players, distinct pseudonyms and players affected by hash collisions for each pseudonym length."""
    exploded_lengths = F.explode(F.lit(list(lengths))).alias("n_digits")
    players_per_pseudonym = (
        responses.select("player")
        .filter("player IS NOT NULL")
        .distinct()
        .select("player", exploded_lengths)
        .groupBy("n_digits", pseudonym("player", F.col("n_digits")))
        .agg(F.expr("count(*) AS n_holders"))
        .select("n_digits", "n_holders")
    )
    # Ensure each length has an output row even when there are no players.
    zero_counts = responses.sparkSession.range(1, numPartitions=1).select(
        exploded_lengths, F.expr("0L AS n_holders")
    )
    return (
        players_per_pseudonym.unionByName(zero_counts)
        .groupBy("n_digits")
        .agg(
            F.expr("sum(n_holders) AS n_players"),
            F.expr("count_if(n_holders > 0) AS n_pseudonyms"),
            F.expr("sum(if(n_holders > 1, n_holders, 0)) AS n_confused"),
        )
    )


def get_active_players(responses: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the distinct players with a response whose export time is null, or at or after the cutoff."""
    return (
        responses.filter(~_is_before_cutoff(cutoff))
        .select("player")
        .dropna()
        .distinct()
    )


def redact_expired_pii(
    responses: DataFrame, active_players: LookupTable, cutoff: datetime
) -> DataFrame:
    """Set ``expired`` and null out names and free text for inactive players and unnamed rows older than the cutoff.

    No rows are dropped, and previously expired rows stay expired. Active players' older responses are unchanged.
    """
    joined = active_players.select("player", F.lit(True).alias("_active")).join_onto(
        responses, ["player"], ROW_KEY, "left"
    )
    should_expire = F.when(F.isnull("player"), _is_before_cutoff(cutoff)).otherwise(
        F.isnull("_active")
    )
    flagged = joined.withColumn("expired", F.col("expired") | should_expire)
    redacted_columns = {
        name: F.when(~F.col("expired"), F.col(name)) for name in PERSONAL_COLUMNS
    }
    return flagged.withColumns(redacted_columns).select(*responses.columns)


def _is_before_cutoff(cutoff: datetime) -> Column:
    """Check whether ``exported_at`` (timezone-naive UTC) precedes the cutoff. A naive cutoff is treated as UTC."""
    cutoff_utc = cutoff.replace(tzinfo=None) - (cutoff.utcoffset() or timedelta())
    return (
        F.col("exported_at") < F.lit(cutoff_utc.isoformat()).cast("timestamp_ntz")
    ).eqNullSafe(True)
