"""Suggest topics for questions that match no keyword rule."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.functions.text import is_held_out, split_words
from learngain.operators.catalog import get_distinct_questions
from learngain.operators.responses import classify_topic
from learngain.settings import DEFAULTS, Settings

_N_WORD_FEATURES = 2**16

# Most hash buckets are empty, so the usual add-one smoothing would dominate the counts of a small topic.
_SMOOTHING = 0.01


def suggest_question_topics(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a topic, with its probability, for every question that falls back to the default topic.

    A naive Bayes model is trained on the rule-labelled questions, with the keywords removed so that it has
    to rely on the other words. A quarter of those questions is held out and also returned, to show how
    often the suggestion agrees with the rule.
    """
    questions = materialise(classify_topic(get_distinct_questions(responses), settings))
    lowered = F.lower("question")
    masked_text = reduce(
        lambda text, rule: F.replace(text, F.lit(rule.keyword.lower())),
        settings.topic_rules,
        lowered,
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_N_WORD_FEATURES,
        binary=True,
    )
    examples = hashing_tf.transform(
        questions.withColumn("words", split_words(masked_text))
    )

    is_training = (F.col("topic") != settings.default_topic) & ~is_held_out(lowered)
    training_set = examples.filter(is_training)
    inference_set = examples.filter(~is_training)
    topics = sorted(training_set.agg(F.collect_set("topic")).first()[0])
    if topics:
        labelled = training_set.withColumn(
            "label", F.array_position(F.lit(topics), F.col("topic")) - 1
        )
        inference_set = (
            NaiveBayes(smoothing=_SMOOTHING).fit(labelled).transform(inference_set)
        )
        suggestion = F.get(F.lit(topics), F.col("prediction").cast("int"))
        probability = F.round(F.array_max(vector_to_array("probability")), 6)
    else:
        suggestion = F.expr("string(NULL)")
        probability = F.expr("double(NULL)")
    return inference_set.select(
        "question",
        F.col("topic").alias("rule_topic"),
        suggestion.alias("suggested_topic"),
        probability.alias("probability"),
    )
