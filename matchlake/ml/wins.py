"""Predict the winner of a game from its draft."""

import logging
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.lake import Lake
from matchlake.ml.vectors import sparse_vector
from matchlake.models.drafts import drafted_champions
from matchlake.models.facts import decided_games, explode_team_perspectives, with_side
from matchlake.models.relations import Relations
from matchlake.operators.joins import hint_no_broadcast
from matchlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed, and unseen champions need no special handling.
_NUM_DRAFT_FEATURES = 2**15
# L2 penalty on the total log loss; shrinks the coefficients of rarely drafted champions toward zero.
_DRAFT_PENALTY = 30.0
_PROBABILITY_DECIMALS = 6


def _hash_draft_features() -> Column:
    """Return the hashed feature indices of a team row's side, picks and bans."""

    def hash_feature(name: str, value: Column) -> Column:
        return F.pmod(F.hash(F.lit(name), value), F.lit(_NUM_DRAFT_FEATURES))

    def hash_champions(name: str) -> Column:
        champions = F.coalesce(drafted_champions(F.col(name)), F.array())
        return F.transform(champions, lambda champion: hash_feature(name, champion))

    return F.concat(
        F.array(hash_feature("side", F.col("side"))),
        hash_champions("picks"),
        hash_champions("bans"),
    )


def build_draft_examples(
    games: DataFrame, player_games: DataFrame, context: DataFrame
) -> DataFrame:
    """Build one example per game with a date and a winner, where ``team`` is the first by name.

    The ``features`` are that team's picks, bans and side minus those of its ``opponent``. Swapping
    the teams negates them, so a model without an intercept treats both teams symmetrically.
    """
    game_results = decided_games(
        with_side(games, player_games), "team", _hash_draft_features().alias("features")
    )
    dated_games = game_results.join(
        hint_no_broadcast(context.where(F.col("match_date").isNotNull())), "game_url"
    )
    own = F.col("own.features")
    other = F.col("other.features")
    symmetric_diff = F.sort_array(
        F.concat(F.array_except(own, other), F.array_except(other, own))
    )
    signs = F.transform(
        "unshared", lambda index: F.when(F.array_contains(own, index), 1).otherwise(-1)
    )
    return (
        explode_team_perspectives(dated_games)
        .where(F.col("own.team") < F.col("other.team"))
        .withColumn("unshared", symmetric_diff)
        .select(
            "game_url",
            "match_date",
            "win",
            "own.team",
            F.col("other.team").alias("opponent"),
            sparse_vector(_NUM_DRAFT_FEATURES, F.col("unshared"), signs).alias(
                "features"
            ),
        )
    )


def _expand_to_both_teams(scored: DataFrame) -> DataFrame:
    """Return two rows per scored game, with probabilities strictly between 0 and 1 that sum to 1."""
    epsilon = 10.0**-_PROBABILITY_DECIMALS
    clipped = F.least(F.greatest("chance", F.lit(epsilon)), F.lit(1 - epsilon))
    win_prob = F.round(clipped, _PROBABILITY_DECIMALS)
    team_rows = F.stack(
        F.lit(2), "team", "win", win_prob, "opponent", ~F.col("win"), 1 - win_prob
    )
    return scored.select("game_url", team_rows.alias("team", "win", "win_probability"))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute mean log loss and accuracy. A win probability of 0.5 counts as half correct."""
    outcome_prob = F.when(F.col("win"), F.col("win_probability")).otherwise(
        1 - F.col("win_probability")
    )
    return predictions.agg(
        F.count("*").alias("predictions"),
        F.avg(-F.log(outcome_prob)).alias("log_loss"),
        F.avg((F.signum(outcome_prob - 0.5) + 1) / 2).alias("accuracy"),
    )


def draft_win_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train on past drafts to predict winners from picks, bans and side, and score holdout games.

    The model is saved under ``ml/draft_win_model`` and reloaded for scoring. Log loss and accuracy
    are stored as ``reports/draft_win_model``.
    """
    lake = Lake(spark, data_dir, **options)
    relations = Relations(lake)
    examples = materialize(
        build_draft_examples(
            relations.games, relations.player_games, relations.game_context
        )
    )
    is_train = F.col("match_date") < lake.settings.holdout_start
    train_df = examples.where(is_train)
    holdout_df = examples.where(~is_train)

    if train_count := train_df.count():
        regression = LogisticRegression(
            fitIntercept=False,
            standardization=False,
            regParam=_DRAFT_PENALTY / train_count,
            family="binomial",
        )
        model_path = f"{lake.warehouse_dir}/ml/draft_win_model/{uuid.uuid4().hex}"
        regression.fit(train_df.withColumn("label", F.col("win").cast("double"))).save(
            model_path
        )
        win_prob = vector_to_array(F.col("probability"))[1]
        scored = (
            LogisticRegressionModel.load(model_path)
            .transform(holdout_df)
            .withColumn("chance", win_prob)
        )
    else:
        model_path = None
        scored = holdout_df.withColumn("chance", F.lit(0.5))

    predictions = lake.store(
        "ml", "draft_win_predictions", _expand_to_both_teams(scored)
    )
    metrics = evaluate_predictions(predictions).withColumn(
        "model_path", F.lit(model_path).cast("string")
    )
    logger.info(
        "draft model: %s", lake.store("reports", "draft_win_model", metrics).first()
    )
    return predictions
