"""Elo and Bradley-Terry team ratings. Both first aggregate games by team and opponent."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.lake import Lake
from matchlake.models.relations import Relations
from matchlake.operators.joins import join_skewed
from matchlake.sources.scratch import materialize, materialize_with_metrics

_INITIAL_RATING = 1500.0
_RATING_SCALE = 400
_K_FACTOR = 32
# The K-factor is scaled down for teams that play more than this many games in a quarter.
_UNDAMPED_GAMES = 10
# Materialize the ratings after this many quarters to truncate their lineage.
_QUARTERS_PER_JOB = 4

# Prior: every team gets this many wins and as many losses against a virtual team of strength 1.
_PRIOR_WINS = 5
_STRENGTH_TOLERANCE = 0.002
# The inner solver stops once the squared residual falls to this fraction of its initial value.
_INNER_TOLERANCE = 0.003
# Maximum absolute change in a team's log strength per Newton step.
_MAX_STEP_SIZE = 1.5


def _aggregate_pairings(team_facts: DataFrame, *period_columns: str) -> DataFrame:
    return team_facts.groupBy("team", "opponent", *period_columns).agg(
        F.count("*").alias("games"), F.count_if("win").alias("wins")
    )


def update_quarterly_ratings(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
    """Update every team's ``rating`` from one quarter's pairings, and append to its ``history``.

    The pairings must also include a null-opponent row for every team. This preserves inactive teams
    in the inner join, which, unlike an outer join, can be split on a skewed team key. The ratings
    are referenced only once, so the query plan grows linearly with the number of quarters.
    """
    # A pairing has two rows, one for each of its teams.
    rating_sum = "sum(rating) OVER (PARTITION BY least(team, opponent), greatest(team, opponent))"
    expected_wins = (
        f"games / (1 + pow(10, ({rating_sum} - 2 * rating) / {_RATING_SCALE}))"
    )
    rating_delta = (
        f"{_K_FACTOR} * least(1, {_UNDAMPED_GAMES} / sum(games)) * sum(wins - expected)"
    )
    return (
        join_skewed(pairings, ratings, ["team"])
        .selectExpr("*", f"{expected_wins} AS expected")
        .groupBy("team", "history")
        .agg(
            F.expr("max(quarter_start) AS quarter_start"),
            F.expr("sum(games) AS games"),
            F.expr("sum(wins) AS wins"),
            F.expr(f"max(rating) + coalesce({rating_delta}, 0) AS rating"),
        )
        .selectExpr(
            "team",
            "rating",
            "history || array(struct(quarter_start, games, wins, rating)) AS history",
        )
    )


def compute_elo_ratings(team_facts: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every quarter in which it played.

    All games in a quarter use the ratings from the start of that quarter.
    """
    dated_facts = team_facts.where(F.col("match_date").isNotNull())
    pairings = materialize(
        _aggregate_pairings(
            dated_facts.withColumn("quarter_start", F.trunc("match_date", "quarter")),
            "quarter_start",
        ).hint("rebalance", "quarter_start"),
        partition_by="quarter_start",
    )
    empty_history = F.array().cast(
        "array<struct<quarter_start:date,games:bigint,wins:bigint,rating:double>>"
    )
    teams = materialize(pairings.select("team").distinct())
    # Safe to collect: there is only one row per quarter.
    quarters = sorted(
        row[0] for row in pairings.select("quarter_start").distinct().collect()
    )
    ratings = teams.withColumns(
        {"rating": F.lit(_INITIAL_RATING), "history": empty_history}
    )
    histories = [ratings]
    for start in range(0, len(quarters), _QUARTERS_PER_JOB):
        ratings = ratings.withColumn("history", empty_history)
        for quarter in quarters[start : start + _QUARTERS_PER_JOB]:
            quarter_pairings = pairings.where(F.col("quarter_start") == quarter)
            ratings = update_quarterly_ratings(
                ratings, quarter_pairings.unionByName(teams, allowMissingColumns=True)
            )
        ratings = materialize(ratings)
        histories.append(ratings)
    return (
        reduce(DataFrame.union, histories)
        .select("team", F.inline("history"))
        .dropna(subset="games")
    )


def team_elo_ratings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the quarterly Elo rating history of all teams."""
    return compute_elo_ratings(
        Relations(Lake(spark, data_dir, **options)).team_game_facts
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_sums(teams: DataFrame, contributions: DataFrame) -> DataFrame:
    """Add the summed ``contributions`` to each team's row in a single shuffle."""
    combined = teams.unionByName(contributions, allowMissingColumns=True)
    return combined.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )


def _compute_gradient_and_hessian(
    teams: DataFrame, pairings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the log-likelihood's gradient and negative Hessian at the log strengths (``level``).

    The first result has each team's gradient as ``surplus`` (actual minus expected wins) and its
    diagonal entry as ``stiffness`` (the variance of its wins). The second has the off-diagonal
    magnitudes as ``coupling`` (each pairing's contribution to that variance).
    """
    log_strengths = teams.select("team", "level")
    win_prob = _sigmoid(F.col("level") - F.col("other_level"))
    pairing_terms = materialize(
        join_skewed(pairings, log_strengths, ["team"])
        .transform(
            join_skewed, log_strengths.toDF("opponent", "other_level"), ["opponent"]
        )
        .select(
            "team",
            (F.col("wins") - F.col("games") * win_prob).alias("surplus"),
            (F.col("games") * win_prob * (1 - win_prob)).alias("stiffness"),
            "opponent",
        )
    )
    win_prob = _sigmoid(F.col("level"))
    prior_terms = {
        "surplus": _PRIOR_WINS * (1 - 2 * win_prob),
        "stiffness": 2 * _PRIOR_WINS * win_prob * (1 - win_prob),
    }
    team_terms = _with_sums(
        log_strengths.withColumns(prior_terms), pairing_terms.drop("opponent")
    )
    return team_terms, pairing_terms.select(
        "team", "opponent", F.col("stiffness").alias("coupling")
    )


def _newton_step(teams: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Return each team's ``level`` after one Newton step, solved by conjugate gradients.

    Uses the Chronopoulos and Gear (1989) variant: each iteration takes one join and one
    aggregation, and its two inner products are collected as metrics during the write.
    """
    teams = teams.withColumns(
        dict.fromkeys(("step", "direction", "effect"), F.lit(0.0))
    )
    # The Jacobi-preconditioned residual and its product with the negative Hessian.
    scaled_residual = F.col("surplus") / F.col("stiffness")
    hessian_product = F.col("surplus") - F.col("pull")
    norms, alpha = [], 1.0
    while True:
        opponent_residuals = teams.select(
            F.col("team").alias("opponent"), scaled_residual.alias("move")
        )
        cross_terms = join_skewed(off_diagonal, opponent_residuals, ["opponent"])
        cross_terms = cross_terms.select(
            "team", (F.col("coupling") * F.col("move")).alias("pull")
        )
        teams, (norm, curvature) = materialize_with_metrics(
            _with_sums(teams, cross_terms),
            F.sum(F.col("surplus") * scaled_residual),
            F.sum(hessian_product * scaled_residual),
        )
        beta = norm / norms[-1] if norms else 0.0
        alpha = norm and norm / (curvature - beta * norm / alpha)
        norms.append(norm)
        teams = teams.withColumns(
            {
                "direction": scaled_residual + beta * F.col("direction"),
                "effect": hessian_product + beta * F.col("effect"),
            }
        ).withColumns(
            {
                "step": F.col("step") + alpha * F.col("direction"),
                "surplus": F.col("surplus") - alpha * F.col("effect"),
            }
        )
        if norm <= _INNER_TOLERANCE * norms[0]:
            clipped_step = F.least(
                F.greatest("step", F.lit(-_MAX_STEP_SIZE)), F.lit(_MAX_STEP_SIZE)
            )
            return teams.select("team", (F.col("level") + clipped_step).alias("level"))
        teams = teams.drop("pull")


def fit_strength_ratings(team_facts: DataFrame) -> DataFrame:
    """Fit Bradley-Terry strengths, where strength a beats strength b with probability a / (a + b).

    Newton's method runs until expected and actual wins agree. It uses only joins and aggregations,
    and collects just a few scalars to the driver per iteration.
    """
    pairings = materialize(_aggregate_pairings(team_facts))
    totals = pairings.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in ("games", "wins"))
    )
    # Only the prior fixes a league's overall scale, so the largest ratio of gradient to prior
    # curvature bounds the relative error of every strength.
    win_prob = _sigmoid(F.col("level"))
    error = F.abs("surplus") / (2 * _PRIOR_WINS * win_prob * (1 - win_prob))
    teams = totals.select("team", F.lit(0.0).alias("level"))
    while True:
        teams, off_diagonal = _compute_gradient_and_hessian(teams, pairings)
        teams, (max_error,) = materialize_with_metrics(teams, F.max(error))
        if (max_error or 0) <= _STRENGTH_TOLERANCE:
            return totals.join(
                teams.select("team", F.exp("level").alias("strength")), "team"
            )
        teams = _newton_step(teams, off_diagonal)


def team_strength_ratings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all-time, opponent-adjusted team strengths that are comparable across leagues."""
    return fit_strength_ratings(
        Relations(Lake(spark, data_dir, **options)).team_game_facts
    )
