"""Estimate player ability and question difficulty on one scale using a Rasch model with a standard normal prior.

The parameter count grows with the number of players, so parameters stay in a DataFrame. The optimiser is
vector-free L-BFGS (Chen, Wang and Zhou, NeurIPS 2014): each parameter's row stores its own recent history, and
only a small matrix of dot products is collected to the driver to compute the next step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import cached, materialise, materialise_iteration
from learngain.distributed.dealing import PARTITION_KEY, repartition_by_row_count
from learngain.distributed.lookup import SHARD, SaltedJoin, broadcast_limit
from learngain.functions.text import text_id
from learngain.operators.tally import count_responses

# The prior makes the Hessian diagonally dominant by one, so each parameter's distance from its optimum is bounded
# by the maximum absolute gradient. This tolerance therefore guarantees all odds to within one percent.
_GRADIENT_TOLERANCE = 0.009

_MAX_PASSES = 500
_LBFGS_HISTORY_SIZE = 4
_NEWTON_DAMPING = 0.8
_BROADCAST_BYTES_PER_VALUE = 64

# Each step is a linear combination of these basis vectors: recent steps, their gradient deltas (``turns``),
# the gradient, those deltas and the gradient divided by curvature, and a constant.
_GRADIENT_EXPRS = [*[f"turns[{lag}]" for lag in range(_LBFGS_HISTORY_SIZE)], "gradient"]
_BASIS_EXPRS = [
    *[f"steps[{lag}]" for lag in range(_LBFGS_HISTORY_SIZE)],
    *_GRADIENT_EXPRS,
    *[f"{gradient} / curvature" for gradient in _GRADIENT_EXPRS],
    "1D",
]


class _OptimiserState(NamedTuple):
    """Materialised parameters and their derivatives, with the summary statistics that the optimiser needs."""

    values: DataFrame
    loss: float
    largest_gradient: float
    dot_products: np.ndarray


def ability_difficulty_fit(responses: DataFrame) -> DataFrame:
    """Fit the model and return ``odds``: exp(ability) per player and timepoint, and exp(difficulty) per question.

    A knowledge question is modelled as answered correctly with probability 1 / (1 + exp(difficulty - ability)).
    """
    valid_responses = responses.filter(
        "player IS NOT NULL AND question IS NOT NULL AND is_correct IS NOT NULL"
    )
    repartitioned = repartition_by_row_count(
        valid_responses, ["timepoint", "player"], split_by="question"
    )
    response_counts = materialise(
        count_responses(
            repartitioned, "timepoint", "player", "question", PARTITION_KEY
        ).select(
            "timepoint",
            "player",
            "question",
            "n_answers",
            "n_correct",
            text_id(F.concat_ws(":", "timepoint", "player")).alias("learner"),
            text_id(F.concat(F.lit("question:"), "question")).alias("item"),
        )
    )
    param_metadata = materialise(
        response_counts.selectExpr(
            "stack(2, learner, timepoint, player, item, 'question', question) AS (id, kind, name)",
            "*",
        )
        .groupBy("id", "kind", "name")
        .agg(F.sum("n_answers").alias("n_answers"))
    )
    fitted_params = _fit(
        response_counts.select("learner", "item", "n_answers", "n_correct"),
        param_metadata,
    )
    return param_metadata.join(fitted_params, "id").select(
        "kind", "name", "n_answers", F.exp("value").alias("odds")
    )


def _fit(response_counts: DataFrame, param_metadata: DataFrame) -> DataFrame:
    spark = response_counts.sparkSession
    empty_history = f"array_repeat(0D, {_LBFGS_HISTORY_SIZE})"
    initial_params = param_metadata.selectExpr(
        "id",
        "kind = 'question' AS is_item",
        "0D AS value",
        "0D AS last_gradient",
        f"{empty_history} AS steps",
        f"{empty_history} AS turns",
    )
    can_broadcast_items = initial_params.filter(
        "is_item"
    ).count() * _BROADCAST_BYTES_PER_VALUE <= broadcast_limit(spark)
    item_join = None if can_broadcast_items else SaltedJoin(response_counts, ["item"])

    def join_difficulty(df: DataFrame, trial: DataFrame) -> DataFrame:
        items = trial.filter("is_item").selectExpr("id AS item", "value AS difficulty")
        return (
            item_join.join(df, items, ["learner"])
            if item_join
            else df.join(F.broadcast(items), "item")
        )

    # Partition and sort by learner once, so each iteration shuffles the abilities rather than the response counts.
    learner_join = SaltedJoin(response_counts, ["learner"])
    join_keys = ["learner", SHARD]
    n_partitions = max(response_counts.rdd.getNumPartitions(), 1)
    with cached(
        learner_join.spread(response_counts, ["item"])
        .repartition(n_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    ) as salted_counts:

        def evaluate(trial: DataFrame) -> _OptimiserState:
            abilities = learner_join.repeat(
                trial.filter("NOT is_item").selectExpr(
                    "id AS learner", "value AS ability"
                )
            )
            with_ability = salted_counts.join(abilities.hint("merge"), join_keys).drop(
                SHARD
            )
            return _materialise_state(
                _compute_derivatives(join_difficulty(with_ability, trial), trial)
            )

        state, step_size = evaluate(initial_params), 1.0
        for _ in range(_MAX_PASSES):
            if state.largest_gradient <= _GRADIENT_TOLERANCE:
                return state.values.select("id", "value")
            trial_state = evaluate(
                _apply_step(
                    state.values,
                    step_size * _compute_descent_weights(state.dot_products),
                )
            )
            loss_increased = trial_state.loss > state.loss * (1 + 1e-12)
            state, step_size = (
                (state, step_size / 2) if loss_increased else (trial_state, 1.0)
            )
    raise RuntimeError(
        f"Abilities and difficulties did not settle in {_MAX_PASSES} passes."
    )


def _compute_derivatives(response_counts: DataFrame, trial: DataFrame) -> DataFrame:
    """Compute each parameter's gradient, curvature and loss contribution (negative log-likelihood plus the prior)."""
    likelihood_terms = (
        response_counts.selectExpr("*", "ability - difficulty AS lead")
        .selectExpr("*", "1 / (1 + exp(-lead)) AS p")
        .selectExpr(
            "stack(2, learner, 1, item, -1) AS (id, sign)",
            "n_answers * p - n_correct AS excess",
            "n_answers * p * (1 - p) AS information",
            "n_answers * (greatest(lead, 0) + log1p(exp(-abs(lead)))) - n_correct * lead AS surprise",
        )
        .groupBy("id")
        .agg(
            F.expr("sum(sign * excess) AS pull"),
            *[F.sum(name).alias(name) for name in ("information", "surprise")],
        )
    )
    return likelihood_terms.join(trial.hint("merge"), "id").selectExpr(
        "id",
        "is_item",
        "value",
        "steps",
        "pull + value AS gradient",
        f"concat(array(pull + value - last_gradient), slice(turns, 1, {_LBFGS_HISTORY_SIZE - 1})) AS turns",
        "information + 1 AS curvature",
        "(surprise + value * value) / 2 AS loss",
    )


def _materialise_state(params: DataFrame) -> _OptimiserState:
    """Materialise the parameters and collect one fixed-size summary per partition."""
    n_basis = len(_BASIS_EXPRS)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        max_gradient = 0.0
        dots = np.zeros((n_basis, n_basis))
        for batch in batches:
            losses, gradients, *basis = (column.to_numpy() for column in batch.columns)
            loss = loss + losses.sum()
            max_gradient = np.abs(gradients).max(initial=max_gradient)
            dots += np.inner(basis, basis)
        yield pa.record_batch(
            {"loss": [loss], "largest": [max_gradient], "dots": [dots.ravel()]}
        )

    materialised = materialise_iteration(params)
    vectors = materialised.selectExpr(
        "loss",
        "gradient",
        *[f"{expr} AS b{index}" for index, expr in enumerate(_BASIS_EXPRS)],
    )
    summaries = vectors.mapInArrow(
        summarise_partition, "loss double, largest double, dots array<double>"
    ).collect()
    dot_products = sum(
        (np.reshape(row.dots, (n_basis, n_basis)) for row in summaries),
        np.zeros((n_basis, n_basis)),
    )
    largest_gradient = max((row.largest for row in summaries), default=0.0)
    return _OptimiserState(
        materialised, sum(row.loss for row in summaries), largest_gradient, dot_products
    )


def _compute_descent_weights(dot_products: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion and return the descent direction as weights on the basis vectors."""

    def dot(left: np.ndarray, right: np.ndarray) -> float:
        return left @ dot_products @ right

    basis = np.eye(len(_BASIS_EXPRS))
    steps = basis[:_LBFGS_HISTORY_SIZE]
    grad_deltas = basis[_LBFGS_HISTORY_SIZE : 2 * _LBFGS_HISTORY_SIZE]
    constant = basis[-1]
    history = [
        (step, grad_delta)
        for step, grad_delta in zip(steps, grad_deltas, strict=True)
        if dot(step, grad_delta) > 0
    ]

    direction = basis[_BASIS_EXPRS.index("gradient")]
    alphas = []
    for step, grad_delta in history:
        alphas.append(dot(step, direction) / dot(step, grad_delta))
        direction = direction - alphas[-1] * grad_delta
    # Precondition by moving each weight to the matching curvature-scaled basis vector. Then centre: the likelihood
    # is invariant to shifting all parameters by a constant, so at the optimum they sum to zero.
    direction = _NEWTON_DAMPING * np.roll(direction, len(_GRADIENT_EXPRS))
    direction -= constant * dot(constant, direction) / dot(constant, constant)
    for (step, grad_delta), alpha in zip(
        reversed(history), reversed(alphas), strict=True
    ):
        direction += step * (alpha - dot(grad_delta, direction) / dot(step, grad_delta))
    return -direction


def _apply_step(params: DataFrame, weights: np.ndarray) -> DataFrame:
    step_expr = " + ".join(
        f"{weight!r}D * {expr}"
        for weight, expr in zip(weights.tolist(), _BASIS_EXPRS, strict=True)
    )
    return params.selectExpr("*", f"{step_expr} AS move").selectExpr(
        "id",
        "is_item",
        "value + move AS value",
        "gradient AS last_gradient",
        f"concat(array(move), slice(steps, 1, {_LBFGS_HISTORY_SIZE - 1})) AS steps",
        "turns",
    )
