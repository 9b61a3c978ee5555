"""Estimate each objective's effect on the odds of winning with ridge logistic regression.

The L2 penalty also applies to the intercept, which MLlib does not support. With five terms,
Newton's method converges to the exact solution in a few aggregations.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.domain import SIDES
from matchlake.lake import Lake
from matchlake.ml.vectors import dot
from matchlake.models.facts import decided_games, with_side
from matchlake.models.relations import Relations
from matchlake.sources.scratch import materialize

_TERMS = ["intercept", "first_blood", "first_tower", "dragon_lead", "baron_lead"]
_STEP_TOLERANCE = 1e-12
# Near the solution, relative changes in the loss below this threshold are rounding noise.
_LOSS_TOLERANCE = 1e-12
_MAX_ITERATIONS = 200


def build_objective_examples(games: DataFrame, player_games: DataFrame) -> DataFrame:
    """Count ``games`` per distinct ``terms`` array and outcome, from the blue side's perspective."""
    winner, loser = F.col("winner"), F.col("loser")
    blue_won = winner["side"] == SIDES[0]
    blue = F.when(blue_won, winner).otherwise(loser)
    red = F.when(blue_won, loser).otherwise(winner)
    flag_columns = ("first_blood", "first_tower")
    count_columns = ("dragons", "barons")
    terms = F.array(
        F.lit(1.0),
        *(blue[name].cast("double") * 2 - 1 for name in flag_columns),
        *(blue[name].cast("double") - red[name] for name in count_columns),
    )
    return (
        decided_games(
            with_side(games, player_games), "side", *flag_columns, *count_columns
        )
        .where(winner["side"] != loser["side"])
        .groupBy(terms.alias("terms"), blue_won.alias("win"))
        .agg(F.count("*").alias("games"))
        .where(F.forall("terms", lambda term: term.isNotNull()))
    )


def _compute_loss_and_step(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized total log loss and the Newton step at ``coefficients``."""
    terms = [f"terms[{index}]" for index in range(len(_TERMS))]
    summands = ["log1p(exp(-abs(margin))) + greatest(if(win, -margin, margin), 0)"]
    summands += [f"(chance - int(win)) * {term}" for term in terms]
    summands += [
        f"chance * (1 - chance) * {row} * {column}" for row in terms for column in terms
    ]
    loss, *derivatives = (
        examples.withColumn("margin", dot(F.col("terms"), F.lit(coefficients.tolist())))
        .selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
        .selectExpr(*(f"coalesce(sum(games * ({summand})), 0)" for summand in summands))
        .collect()[0]
    )
    gradient = derivatives[: len(terms)] + coefficients
    hessian = np.reshape(derivatives[len(terms) :], (len(terms), -1)) + np.eye(
        len(terms)
    )
    return loss + coefficients @ coefficients / 2, -np.linalg.solve(hessian, gradient)


def _fit(examples: DataFrame) -> np.ndarray:
    """Run Newton's method to convergence, halving any step that would increase the loss."""
    coefficients = np.zeros(len(_TERMS))
    loss, step = _compute_loss_and_step(examples, coefficients)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefficients
        new_loss, new_step = _compute_loss_and_step(examples, coefficients + step)
        if new_loss <= loss * (1 + _LOSS_TOLERANCE):
            coefficients = coefficients + step
            loss = new_loss
            step = new_step
        else:
            step = step / 2
    raise ArithmeticError(
        f"the regression has not settled after {_MAX_ITERATIONS} passes"
    )


def compute_objective_odds(games: DataFrame, player_games: DataFrame) -> DataFrame:
    """Return the odds ratio of each term and the number of games used to fit the model."""
    examples = materialize(build_objective_examples(games, player_games))
    odds_ratios = F.map_from_arrays(
        F.lit(_TERMS), F.lit(np.exp(_fit(examples)).tolist())
    )
    return examples.agg(F.coalesce(F.sum("games"), F.lit(0)).alias("examples")).select(
        F.explode(odds_ratios).alias("term", "odds_ratio"), "examples"
    )


def objective_win_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each objective's effect on the odds of winning, controlling for the others."""
    relations = Relations(Lake(spark, data_dir, **options))
    return compute_objective_odds(relations.games, relations.player_games)
