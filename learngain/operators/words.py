"""Word frequencies in free-text answers. Comments repeated across rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.ranking import get_top_n_rows
from learngain.functions.text import split_words
from learngain.schemas import FREE_TEXT_COLUMNS
from learngain.settings import DEFAULTS, Settings


def explode_words(
    df: DataFrame, text: str, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode a text column into one row per ``word``, removing stop words and retaining the ``keep`` columns."""
    return (
        df.filter(F.isnotnull(text))
        .select(*keep, F.explode(split_words(text)).alias("word"))
        .filter(~F.col("word").isin([word.lower() for word in settings.stop_words]))
    )


def word_counts(
    df: DataFrame,
    settings: Settings = DEFAULTS,
    text: str = "open_text",
    per: Sequence[str] = (),
) -> DataFrame:
    """Count word occurrences in a text column, optionally grouped by the ``per`` columns."""
    return explode_words(df, text, settings, keep=per).groupBy(*per, "word").count()


def top_words(
    df: DataFrame,
    settings: Settings = DEFAULTS,
    text: str = "open_text",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the most frequent words in a text column, overall or ``per`` group, breaking ties alphabetically."""
    counts = word_counts(df, settings, text, per)
    ranked = get_top_n_rows(
        counts, settings.n_top_words, [F.negative("count"), "word"], per
    )
    return ranked.select(*per, "position", "word", "count")


def top_words_by_field(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most frequent words in each free-text column, using a single pass over the responses."""
    responses_with_text = responses.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in FREE_TEXT_COLUMNS)
    )
    texts = responses_with_text.unpivot([], list(FREE_TEXT_COLUMNS), "field", "text")
    return top_words(texts, settings, text="text", per=["field"])


def distinctive_session_words(
    responses: DataFrame, settings: Settings = DEFAULTS, n: int = 10
) -> DataFrame:
    """Return each session's top ``n`` feedback words by TF-IDF weight, treating each session as one document."""
    counts = materialise(word_counts(responses, settings, per=["session"]))
    weighted = (
        counts.withColumn("n_using", F.count("*").over(Window.partitionBy("word")))
        .withColumn("n_sessions", counts.select(F.count_distinct("session")).scalar())
        .filter("n_using < n_sessions")
        .withColumn("weight", F.expr("round(count * ln(n_sessions / n_using), 6)"))
    )
    ranked = get_top_n_rows(
        weighted, n, [F.negative("weight"), "word"], per=["session"]
    )
    return ranked.select("session", "position", "word", "count", "weight")
