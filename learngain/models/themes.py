"""Find themes in open-text feedback with a mixture of unigrams (Nigam, McCallum, Thrun and Mitchell, 2000).

Comments are short, so each is assumed to have a single theme. Expectation maximisation (EM) alternates between two
tables, the posterior theme probabilities per comment (``beliefs``) and the theme weights per word, joined through
one row per comment and word. Neither is collected to the driver, so the vocabulary size is unbounded. Several
initialisations (``starts``) run in parallel as extra columns of the same rows, and the best is run to convergence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.distributed.lookup import SaltedJoin, broadcast_limit
from learngain.distributed.ranking import get_top_n_rows
from learngain.functions.text import split_words
from learngain.settings import DEFAULTS, Settings

UNASSIGNED = "(unassigned)"

_N_STARTS = 8
_N_TRIAL_PASSES = 5

# The fit has converged once an iteration improves the log-likelihood by less than this fraction.
_TOLERANCE = 1e-3

# Smoothing weight that prevents a single word from ruling out a theme the rest of the comment supports.
_BACKGROUND_SHARE = 0.05

# Avoids division by zero when a theme has no comments left.
_EPSILON = 1e-9

_BROADCAST_BYTES_PER_WORD = 64

# Pronouns and fillers. They are included in word counts but say nothing about a comment's theme.
_STOP_WORDS = tuple(
    "i me my we us our you your he she they their so too very but not are has have did out".split()
)


def feedback_themes(
    responses: DataFrame,
    settings: Settings = DEFAULTS,
    n_themes: int = 6,
    n_top_words: int = 8,
) -> DataFrame:
    """Return one row per session and theme, with themes numbered from most to least prevalent.

    ``top_words`` describes the theme, ``n_comments`` counts the session's comments for which it is the most likely
    theme, and ``share`` is its probability-weighted fraction of the session's comments. Comments that share no word
    with any other are counted in a row with a null theme, so ``n_comments`` sums to the session's total and ``share``
    to 1. A comment that a player repeats on several rows of one file counts once.
    """
    themes = range(n_themes)
    comments = _tokenize_comments(responses, settings)
    beliefs = _fit(comments, themes)
    sizes = beliefs.agg(
        *_build_theme_exprs(themes, "coalesce(round(sum(n * belief_{k}), 6), 0)")
    ).first()
    themes_by_size = sorted(themes, key=lambda theme: -sizes[theme])

    ordered = beliefs.select(
        "comment",
        F.array(*_build_theme_exprs(themes_by_size, "round(belief_{k}, 9)")).alias(
            "beliefs"
        ),
    )
    theme_counts = (
        comments.join(ordered.hint("merge"), "comment", "left")
        .select(
            "session",
            "n",
            "beliefs",
            F.posexplode_outer("beliefs").alias("theme", "belief"),
        )
        .groupBy("session", "theme")
        .agg(
            F.expr(
                "sum(if(theme <=> array_position(beliefs, array_max(beliefs)) - 1, n, 0)) AS n_comments"
            ),
            F.expr("sum(n * coalesce(belief, 1)) AS part"),
        )
        .withColumn(
            "share",
            F.round(
                F.col("part") / F.sum("n_comments").over(Window.partitionBy("session")),
                6,
            ),
        )
    )
    summary = theme_counts.join(
        F.broadcast(_get_top_words(beliefs, themes_by_size, n_top_words)),
        "theme",
        "left",
    )
    top_words = F.when(F.isnull("theme"), UNASSIGNED).otherwise(F.col("top_words"))
    return summary.select(
        "session", "theme", top_words.alias("top_words"), "n_comments", "share"
    )


def _build_theme_exprs(themes: range | list[int], template: str) -> list[Column]:
    return [F.expr(template.format(k=theme)) for theme in themes]


def _tokenize_comments(responses: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct ``words`` and occurrence count ``n`` of each comment text in each session."""
    stop_words = F.lit([word.lower() for word in (*settings.stop_words, *_STOP_WORDS)])
    words = F.filter(
        F.array_except(split_words("open_text"), stop_words),
        lambda word: word.rlike(r"\p{L}"),
    )
    return materialise(
        responses.filter("open_text IS NOT NULL")
        .groupBy("session", "open_text")
        .agg(F.count_distinct(F.struct("source_file", "player")).alias("n"))
        .select(
            "session",
            F.monotonically_increasing_id().alias("comment"),
            "n",
            words.alias("words"),
        )
    )


class _WordOccurrences:
    """Occurrences of recurring words in the comments. ``texts`` holds the ``words`` of each comment that has any.

    A few common words account for most occurrences. As many as fit within the broadcast limit use a broadcast
    join, so only the occurrences of the remaining words are shuffled.
    """

    def __init__(self, comments: DataFrame, n_values_per_word: int) -> None:
        occurrences = comments.select("comment", "n", F.explode("words").alias("word"))
        vocabulary = materialise(
            occurrences.groupBy("word")
            .agg(F.sum("n").alias("n_uses"))
            .filter("n_uses > 1")
        )
        n_common = max(0, broadcast_limit(comments.sparkSession)) // (
            _BROADCAST_BYTES_PER_WORD + 8 * n_values_per_word
        )
        self._common = materialise(
            vocabulary.orderBy(F.desc("n_uses"), "word").limit(n_common).select("word")
        )
        self._all = occurrences
        self._rare = materialise(
            occurrences.join(F.broadcast(self._common), "word", "left_anti")
        )
        self._shards = SaltedJoin(self._rare, ["word"])
        by_comment = self.join(vocabulary).groupBy("comment", "n")
        self.texts = materialise(
            by_comment.agg(F.sort_array(F.collect_list("word")).alias("words"))
        )

    def join(self, word_lookup: DataFrame) -> DataFrame:
        """Join a materialised table with one row per ``word`` onto every occurrence."""
        common = word_lookup.join(F.broadcast(self._common), "word", "left_semi")
        rare = self._shards.join(self._rare, word_lookup, ["comment"])
        return self._all.join(F.broadcast(common), "word").unionByName(rare)


def _fit(comments: DataFrame, themes: range) -> DataFrame:
    """Fit the model and return the ``belief_<theme>`` posteriors of every comment that has a recurring word."""
    # Theme indices are consecutive across starts, and each start is represented by its range of indices.
    starts = [
        range(offset, offset + len(themes))
        for offset in range(0, _N_STARTS * len(themes), len(themes))
    ]
    occurrences = _WordOccurrences(comments, _N_STARTS * len(themes))
    init_exprs = [
        f"pmod(xxhash64({index}, words), {len(themes)}) AS guess_{index}"
        for index in range(_N_STARTS)
    ]
    one_hot = [
        f"double(guess_{k // len(themes)} = {k % len(themes)}) AS belief_{k}"
        for start in starts
        for k in start
    ]
    beliefs = occurrences.texts.selectExpr("*", *init_exprs).selectExpr(
        "comment", "n", "words", *one_hot
    )
    if beliefs.isEmpty():
        return beliefs

    for _ in range(_N_TRIAL_PASSES):
        beliefs = _improve(beliefs, starts, occurrences)
    log_likelihood, best_index = _select_best_start(beliefs, starts)
    rename_exprs = [
        f"belief_{k} AS belief_{theme}" for theme, k in enumerate(starts[best_index])
    ]
    beliefs = beliefs.selectExpr("comment", "n", "words", *rename_exprs)
    gain = float("inf")
    while gain > _TOLERANCE * abs(log_likelihood):
        beliefs = _improve(beliefs, [themes], occurrences)
        gain = _select_best_start(beliefs, [themes])[0] - log_likelihood
        log_likelihood += gain
    return beliefs


def _select_best_start(beliefs: DataFrame, starts: list[range]) -> tuple[float, int]:
    """Return the highest mean log-likelihood and the index of its start. Rounding removes summation-order noise."""
    log_likelihoods = beliefs.agg(
        *_build_theme_exprs(
            range(len(starts)), "round(sum(n * log_likelihood_{k}) / sum(n), 6)"
        )
    ).first()
    return max(
        (log_likelihood, index) for index, log_likelihood in enumerate(log_likelihoods)
    )


def _compute_word_weights(beliefs: DataFrame, themes: range | list[int]) -> DataFrame:
    occurrences = beliefs.withColumn("word", F.explode("words"))
    return occurrences.groupBy("word").agg(
        F.sum("n").alias("n_uses"),
        *_build_theme_exprs(themes, "sum(n * belief_{k}) AS weight_{k}"),
    )


def _improve(
    beliefs: DataFrame, starts: list[range], occurrences: _WordOccurrences
) -> DataFrame:
    """Run one EM iteration: estimate word weights from the posteriors, then recompute the posteriors."""
    themes = [theme for start in starts for theme in start]
    n_tokens, totals, log_priors = beliefs.agg(
        F.expr("sum(n * size(words))"),
        F.array(
            *_build_theme_exprs(
                themes, f"sum(n * size(words) * belief_{{k}}) + {_EPSILON}"
            )
        ).alias("totals"),
        F.array(
            *_build_theme_exprs(
                themes, f"ln(sum(n * belief_{{k}}) / sum(n) + {_EPSILON})"
            )
        ).alias("priors"),
    ).first()
    background = f"{_BACKGROUND_SHARE}D * n_uses / {n_tokens}"
    log_probs = [
        f"ln({1 - _BACKGROUND_SHARE}D * weight_{k} / {totals[k]}D + {background}) AS evidence_{k}"
        for k in themes
    ]
    word_log_probs = materialise(
        _compute_word_weights(beliefs, themes).selectExpr("word", *log_probs)
    )
    score_exprs = [
        F.expr(f"{log_priors[k]}D + sum(evidence_{k}) AS score_{k}") for k in themes
    ]
    scores = occurrences.join(word_log_probs).groupBy("comment").agg(*score_exprs)
    return materialise(
        _compute_posteriors(
            occurrences.texts.join(scores.hint("merge"), "comment"), starts
        )
    )


def _compute_posteriors(scores: DataFrame, starts: list[range]) -> DataFrame:
    """Compute each start's ``log_likelihood_<index>`` with log-sum-exp and normalise its scores into posteriors."""
    max_exprs = []
    log_sum_exprs = []
    output_exprs = []
    for index, start in enumerate(starts):
        max_exprs.append(
            f"array_max(array({', '.join(f'score_{k}' for k in start)})) AS highest_{index}"
        )
        sum_exp = " + ".join(f"exp(score_{k} - highest_{index})" for k in start)
        name = f"log_likelihood_{index}"
        log_sum_exprs.append(f"highest_{index} + ln({sum_exp}) AS {name}")
        output_exprs += [
            name,
            *(f"exp(score_{k} - {name}) AS belief_{k}" for k in start),
        ]
    return (
        scores.selectExpr("*", *max_exprs)
        .selectExpr("*", *log_sum_exprs)
        .selectExpr("comment", "n", "words", *output_exprs)
    )


def _get_top_words(
    beliefs: DataFrame, themes: list[int], n_top_words: int
) -> DataFrame:
    """Return each theme's most relevant words: those that are both frequent in it and specific to it."""
    relevance = F.array(
        *_build_theme_exprs(themes, "round(weight_{k} * weight_{k} / n_uses, 6)")
    )
    word_scores = _compute_word_weights(beliefs, themes).select(
        "word", F.posexplode(relevance).alias("theme", "relevance")
    )
    top_words = get_top_n_rows(
        word_scores, n_top_words, [F.negative("relevance"), "word"], per=["theme"]
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word"))).getField(
        "word"
    )
    return top_words.groupBy("theme").agg(
        F.array_join(sorted_words, ", ").alias("top_words")
    )
