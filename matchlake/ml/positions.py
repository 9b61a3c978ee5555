"""Predict a player's position from their summary statistics."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.measures import weighted_mean
from matchlake.lake import Lake
from matchlake.ml.vectors import dot
from matchlake.models.relations import Relations
from matchlake.operators.parallel import run_concurrently
from matchlake.operators.sequences import numbered
from matchlake.sources.scratch import materialize

_FEATURE_COLUMNS = (
    "avg_kills avg_deaths avg_assists csm gpm kp dmg_pct gold_pct vision_pct dpm vspm wpm wcpm vwpm"
).split()
_NUM_FOLDS = 3


def _fit_classifier(train_df: DataFrame) -> Column:
    """Fit a multinomial regression and return a column expression for the most likely position.

    Missing features are imputed with their training set mean.
    """
    positions, *means = train_df.agg(
        F.sort_array(F.collect_set("known_position")),
        *(F.avg(name) for name in _FEATURE_COLUMNS)
    ).first()
    if len(positions) < 2:
        return F.lit(positions[0] if positions else None).cast("string")

    imputed = [
        F.coalesce(name, F.lit(mean or 0.0))
        for name, mean in zip(_FEATURE_COLUMNS, means)
    ]
    features = F.array(*imputed)
    label = F.array_position(F.lit(positions), F.col("known_position")) - 1
    model = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=20, tol=1e-4
    ).fit(
        train_df.select(
            array_to_vector(features).alias("features"), label.alias("label")
        )
    )
    weights = model.coefficientMatrix.toArray().tolist()
    intercepts = model.interceptVector.toArray().tolist()
    scores = [
        F.struct(
            dot(features, F.lit(row)) + intercept, F.lit(position).alias("position")
        )
        for position, row, intercept in zip(positions, weights, intercepts)
    ]
    return F.greatest(*scores)["position"]


def _predict_fold(profiles: DataFrame, fold: int | None) -> DataFrame:
    """Predict one fold (unlabelled players if None), training on all other labelled players."""
    is_held_out = F.col("fold").eqNullSafe(fold)
    prediction = _fit_classifier(
        profiles.where(~is_held_out).dropna(subset="known_position")
    )
    return profiles.where(is_held_out).select(
        "player_name", "known_position", prediction.alias("predicted_position")
    )


def predict_positions(players: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Return an out-of-fold position prediction for every player."""
    labels = dim_player.select("player_name", F.col("position").alias("known_position"))
    labelled = labels.join(players.select("player_name").distinct(), "player_name")
    # Assign folds round-robin in order of known position, so they are stratified by position.
    numbered_players = numbered(labelled, [], ["known_position", "player_name"])
    weight = F.greatest("games", F.lit(1))
    profiles = materialize(
        players.groupBy("player_name")
        .agg(
            *(
                weighted_mean(F.col(name), weight).alias(name)
                for name in _FEATURE_COLUMNS
            )
        )
        .join(numbered_players, "player_name", "left")
        .withColumn("fold", F.col("position") % _NUM_FOLDS)
    )
    fold_tasks = [
        partial(_predict_fold, profiles, fold) for fold in (*range(_NUM_FOLDS), None)
    ]
    return reduce(DataFrame.union, run_concurrently(players.sparkSession, *fold_tasks))


def player_position_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict positions from player summaries, including for players missing from ``dim_player``.

    The accuracy per known position is stored as ``reports/player_position_model``.
    """
    lake = Lake(spark, data_dir, **options)
    relations = Relations(lake)
    predictions = lake.store(
        "ml",
        "player_positions",
        predict_positions(relations.players, relations.dim_player),
    )
    is_correct = F.col("predicted_position").eqNullSafe(F.col("known_position"))
    accuracy = (
        predictions.dropna(subset="known_position")
        .groupBy("known_position")
        .agg(
            F.count("*").alias("players"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
    )
    lake.store("reports", "player_position_model", accuracy)
    return predictions
