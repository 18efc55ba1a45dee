"""Predict post-training target attainment from pre-training quiz results."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import materialise
from learngain.functions.numbers import has_multiple_values
from learngain.functions.text import is_held_out
from learngain.settings import DEFAULTS, Settings

_N_SESSION_FEATURES = 2048

# Ridge penalty strength, as an equivalent number of enrolments. It shrinks the coefficients of small sessions.
_PRIOR = 5


def predict_target_attainment(
    enrolments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the actual outcome and predicted probability for the enrolments of a 25% holdout of players.

    Fits a logistic regression to the remaining players, using the session and pre-training attempt as features.
    Falls back to the Laplace-smoothed success rate if the training labels or features are constant.
    """
    paired = enrolments.filter("score_change IS NOT NULL").withColumnRenamed(
        "meets_target_after", "met_target"
    )
    examples = materialise(
        _add_features(paired, settings).select(
            "player", "session", "met_target", "features"
        )
    )
    training = examples.filter(~is_held_out("player"))
    holdout = examples.filter(is_held_out("player"))

    n_training, n_positive, features_vary = training.select(
        F.count("*"),
        F.count_if(F.col("met_target") == 1),
        has_multiple_values(F.xxhash64("features")),
    ).first()
    if features_vary and 0 < n_positive < n_training:
        # IRLS converges in a few iterations where LogisticRegression's solver needs fifty,
        # but it cannot handle zero-variance features, such as an unused session hash bucket.
        selector = VarianceThresholdSelector(outputCol="varying")
        regression = GeneralizedLinearRegression(
            family="binomial",
            featuresCol="varying",
            labelCol="met_target",
            regParam=_PRIOR / n_training,
        )
        predictions = (
            Pipeline(stages=[selector, regression]).fit(training).transform(holdout)
        )
    else:
        predictions = holdout.withColumn(
            "prediction", F.lit((n_positive + 1) / (n_training + 2))
        )
    return predictions.select(
        "player", "session", "met_target", F.round("prediction", 6).alias("probability")
    )


def _add_features(enrolments: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``features`` vector. Numeric inputs are clipped so that data-entry outliers cannot dominate the fit."""

    def clip(value: Column, upper_bound: float) -> Column:
        return F.least(F.greatest(value, F.lit(0.0)), F.lit(upper_bound))

    numeric_features = {
        "score_feature": 4
        * clip(F.try_divide("final_score_pre", F.lit(settings.target_score)), 3.0),
        "accuracy_feature": F.expr("coalesce(pct_correct_pre, 50) / 50"),
        "length_feature": F.log1p(clip(F.col("total_questions_pre"), 30.0)),
        "pace_feature": F.log1p(clip(F.col("avg_answer_time_sec_pre"), 60.0)),
        "untimed_feature": F.expr("double(avg_answer_time_sec_pre IS NULL)"),
    }
    session_hasher = FeatureHasher(
        inputCols=["session"],
        outputCol="session_feature",
        numFeatures=_N_SESSION_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "session_feature"], outputCol="features"
    )
    return assembler.transform(
        session_hasher.transform(enrolments.withColumns(numeric_features))
    )
