"""Classical item analysis of question and quiz quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import LookupTable
from learngain.distributed.ranking import add_running_totals
from learngain.functions.numbers import correlation, exact, rounded_percent
from learngain.operators.responses import filter_responses
from learngain.operators.tally import count_responses
from learngain.schemas import POST, PRE, ROW_KEY

# Chi-square critical value for one degree of freedom at the 1% significance level.
_CRITICAL_CHI_SQUARE = 6.635

# Mantel-Fleiss criterion: the test is valid only if the expected correct count is at least this far from both bounds.
_MIN_LEEWAY = 5


def _add_rest_scores(responses: DataFrame) -> DataFrame:
    """Return knowledge answers with ``item`` (1 if correct) and ``rest`` (accuracy on the rest of the attempt)."""
    attempt_key = ["player", "session", "timepoint"]
    named_responses = responses.filter("player IS NOT NULL")
    attempt_totals = count_responses(named_responses, *attempt_key).filter(
        "n_answers > 1"
    )
    answers = filter_responses(named_responses, kind="knowledge").filter(
        "question IS NOT NULL"
    )
    return (
        LookupTable.of(attempt_totals.select(*attempt_key, "n_answers", "n_correct"))
        .join_onto(answers, attempt_key, spread_by=ROW_KEY)
        .selectExpr(
            "*",
            "int(is_correct) AS item",
            "(n_correct - int(is_correct)) / (n_answers - 1) AS rest",
        )
    )


def item_discrimination(responses: DataFrame) -> DataFrame:
    """Compute the item-rest correlation for each question.

    A value near zero indicates poor discrimination; a negative value suggests an incorrect answer key.
    """
    return (
        _add_rest_scores(responses)
        .groupBy("question")
        .agg(
            F.expr("count(*) AS n_answers"),
            correlation("item", "rest").alias("discrimination"),
        )
    )


def question_fairness(
    responses: DataFrame, cohort_column: str = "experience", n_levels: int = 5
) -> DataFrame:
    """Test each question for differential item functioning (DIF), comparing each cohort with all others.

    Players are stratified by rest score. ``odds_ratio`` is the Mantel-Haenszel estimate across strata, and
    ``chi_square`` is its continuity-corrected test statistic. A ratio below 1 is inconclusive by itself:
    ``works_against`` also requires significance at the 1% level and a sufficient sample size.
    """
    stratum_key = ["question", "level"]
    cohort_counts = materialise(
        _add_rest_scores(responses)
        .filter(F.isnotnull(cohort_column))
        .groupBy(
            "question",
            F.expr(f"least(floor(rest * {n_levels}), {n_levels - 1}) AS level"),
            cohort_column,
        )
        .agg(F.expr("count(*) AS n"), F.expr("double(sum(item)) AS n_right"))
    )
    stratum_totals = cohort_counts.groupBy(*stratum_key).agg(
        F.expr("sum(n) AS n_all"), F.expr("sum(n_right) AS n_all_right")
    )
    expected = "sum(n * n_all_right / n_all)"
    variance = "try_divide(n * n_all_right * (n_all - n) * (n_all - n_all_right), pow(n_all, 2) * (n_all - 1))"
    lower_bound = "sum(greatest(0, n + n_all_right - n_all))"
    upper_bound = "sum(least(n, n_all_right))"
    return (
        LookupTable.of(stratum_totals)
        .join_onto(cohort_counts, stratum_key, spread_by=[cohort_column])
        .selectExpr(
            "*",
            "n_all_right - n_right AS others_right",
            "n_all - n - (n_all_right - n_right) AS others_wrong",
        )
        .groupBy("question", cohort_column)
        .agg(
            F.expr("sum(n) AS n_answers"),
            F.try_divide(
                F.expr("sum(n_right * others_wrong / n_all)"),
                F.expr("sum((n - n_right) * others_right / n_all)"),
            ).alias("odds_ratio"),
            F.expr(f"{expected} - sum(n_right) AS shortfall"),
            F.expr(f"sum({variance}) AS variance"),
            F.expr(
                f"round(least({expected} - {lower_bound}, {upper_bound} - {expected}), 6) >= {_MIN_LEEWAY} AS testable"
            ),
        )
        .withColumn(
            "chi_square",
            F.expr("try_divide(pow(greatest(abs(shortfall) - 0.5D, 0), 2), variance)"),
        )
        .withColumn(
            "works_against",
            F.expr(
                f"testable AND shortfall > 0 AND chi_square >= {_CRITICAL_CHI_SQUARE}D"
            ),
        )
        .drop("shortfall", "variance", "testable")
    )


def distractor_analysis(responses: DataFrame) -> DataFrame:
    """Rank each question's wrong answers by descending frequency, with pre- and post-training counts."""
    wrong_answers = (
        responses.filter(
            "question IS NOT NULL AND answer IS NOT NULL AND NOT is_correct"
        )
        .groupBy("question", "answer")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("timepoint") == PRE).alias("n_before"),
            F.count_if(F.col("timepoint") == POST).alias("n_after"),
        )
        .withColumn("options", F.lit(1))
    )
    # Free-text answers have unbounded cardinality, so avoid ranking them in a single window partition.
    ranked = add_running_totals(
        wrong_answers,
        ["n", "options"],
        order_by=[F.desc("n"), "answer"],
        per=["question"],
    )
    return ranked.select(
        "question",
        "answer",
        F.expr("int(options_running) AS position"),
        "n_before",
        "n_after",
        rounded_percent("n", "n_total").alias("pct_of_wrong"),
    )


def quiz_reliability(responses: DataFrame) -> DataFrame:
    """Compute Kuder-Richardson formula 20 (KR-20) reliability per file. Skipped questions count as incorrect.

    The formula needs only the sums and sums of squares of the player-by-question matrix's marginal
    totals. These use integer arithmetic, so zero variance is detected exactly.
    """
    item_scores = (
        filter_responses(responses, kind="knowledge")
        .filter("player IS NOT NULL AND question IS NOT NULL")
        .groupBy("source_file", "player", "question")
        .agg(F.expr("max(int(is_correct)) AS score"))
    )
    marginal_totals = item_scores.groupingSets(
        [["source_file", "player"], ["source_file", "question"]],
        "source_file",
        "player",
        "question",
    ).agg(exact(F.sum("score")).alias("score"))
    file_stats = marginal_totals.groupBy("source_file").agg(
        F.expr("count(player) AS n_players"),
        F.expr("count(question) AS n_questions"),
        F.expr("sum(score) FILTER (WHERE player IS NOT NULL) AS total"),
        F.expr(
            "sum(score * score) FILTER (WHERE player IS NOT NULL) AS player_squares"
        ),
        F.expr(
            "sum(score * score) FILTER (WHERE question IS NOT NULL) AS question_squares"
        ),
    )
    # Both variances are scaled by the squared number of players, which cancels in the ratio.
    item_variance = F.expr("double(n_players * total - question_squares)")
    score_variance = F.expr("double(n_players * player_squares - total * total)")
    reliability = F.expr("try_divide(n_questions, n_questions - 1)") * (
        1 - F.try_divide(item_variance, score_variance)
    )
    return file_stats.select(
        "source_file", "n_players", "n_questions", reliability.alias("reliability")
    )


def answer_time_profile(
    responses: DataFrame, rapid_guess_threshold_sec: float = 1.0
) -> DataFrame:
    """Compute each question's exact median answer time, mean time by correctness and rapid-guess count.

    The median is derived from a histogram to avoid shuffling all of a question's answers to one partition.
    """
    histogram = (
        responses.filter("question IS NOT NULL")
        .groupBy("question", F.col("answer_time_sec").alias("sec"))
        .agg(
            F.expr("count(is_correct) FILTER (WHERE answer_time_sec >= 0) AS n"),
            F.expr("count_if(is_correct) AS n_right"),
        )
        .filter("n > 0")
    )
    lower_median = F.expr("min(sec) FILTER (WHERE 2 * n_running >= n_total)")
    upper_median = F.expr("min(sec) FILTER (WHERE 2 * n_running > n_total)")
    return (
        add_running_totals(histogram, ["n"], order_by=["sec"], per=["question"])
        .groupBy("question")
        .agg(
            F.sum("n").alias("n_answers"),
            F.sum(
                F.when(F.col("sec") < rapid_guess_threshold_sec, F.col("n")).otherwise(
                    0
                )
            ).alias("n_hasty"),
            (lower_median / 2 + upper_median / 2).alias("median_sec"),
            F.expr("try_divide(sum(sec * n_right), sum(n_right)) AS avg_right_sec"),
            F.expr(
                "try_divide(sum(sec * (n - n_right)), sum(n - n_right)) AS avg_wrong_sec"
            ),
        )
    )
