"""A catalog of all question texts, for manual review of wording and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.distributed.ranking import add_running_totals


def get_distinct_questions(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null question texts. Comparison is case- and whitespace-sensitive."""
    return rows.select("question").filter("question IS NOT NULL").distinct()


def build_question_catalog(rows: DataFrame) -> DataFrame:
    """Number the questions alphabetically, ignoring case, and format each as an entry like '007: Why?'."""
    questions = get_distinct_questions(rows).withColumn("n", F.lit(1))
    return add_running_totals(
        questions, ["n"], order_by=[F.lower("question"), "question"]
    ).selectExpr(
        "n_running AS ordinal",
        "question",
        "format_string('%03d: %s', n_running, question) AS entry",
    )
