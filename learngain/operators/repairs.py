"""Optional fixes for data quality issues found by the audits. The standard reports do not apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.distributed.lookup import LookupTable
from learngain.operators.audits import duplicate_exports
from learngain.operators.grouping import alias_columns
from learngain.operators.responses import normalise_responses, tag_exports
from learngain.operators.scores import enrolment_scores, headline_aggregates
from learngain.operators.variants import player_name_variants
from learngain.schemas import ROW_KEY
from learngain.settings import DEFAULTS, Settings


def drop_duplicate_exports(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate files with the same rows, session and timepoint, keeping the one whose path sorts first."""
    duplicates = tag_exports(duplicate_exports(rows), settings)
    canonical_files = duplicates.groupBy("first_file", "session", "timepoint").agg(
        F.min("source_file").alias("source_file")
    )
    redundant_files = LookupTable.of(
        duplicates.join(canonical_files, "source_file", "left_anti").select(
            "source_file"
        )
    )
    return redundant_files.join_onto(
        rows, ["source_file"], spread_by=ROW_KEY, how="left_anti"
    ).select(*rows.columns)


def normalise_player_names(responses: DataFrame) -> DataFrame:
    """Replace each player name variant with its most frequent spelling."""
    spelling_lookup = LookupTable.of(
        player_name_variants(responses).select("player", "main_spelling")
    )
    joined = spelling_lookup.join_onto(
        responses, ["player"], spread_by=ROW_KEY, how="left"
    )
    return joined.withColumn("player", F.coalesce("main_spelling", "player")).select(
        *responses.columns
    )


def cleaning_impact(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return two rows of headline metrics: before ('as_exported') and after ('cleaned') applying both fixes.

    Duplicate files inflate the answer count. Name variants split enrolments, which then count as not improved.
    """

    def compute_stage_metrics(stage: str, responses: DataFrame) -> DataFrame:
        n_answers = F.expr(
            "sum(coalesce(total_questions_pre, 0) + coalesce(total_questions_post, 0)) AS n_answers"
        )
        totals = enrolment_scores(responses, settings).agg(
            n_answers, *alias_columns(headline_aggregates())
        )
        return totals.fillna(0, ["n_answers"]).select(F.lit(stage).alias("stage"), "*")

    cleaned = normalise_player_names(
        normalise_responses(drop_duplicate_exports(rows, settings), settings)
    )
    return compute_stage_metrics(
        "as_exported", normalise_responses(rows, settings)
    ).union(compute_stage_metrics("cleaned", cleaned))
