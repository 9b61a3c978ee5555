"""Cluster player seasons into playing styles with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.lake import Lake
from matchlake.ml.vectors import dot, in_fixed_order
from matchlake.models.relations import Relations
from matchlake.models.staging import PLAYERS
from matchlake.operators.parallel import run_concurrently
from matchlake.sources.scratch import materialize, materialize_and_count

STYLE_MEASURES = ["avg_kills", "avg_deaths", "avg_assists", "csm", "gpm", "dpm"]
_NUM_STYLES = 5
# k-means can converge to a poor local optimum, so run it once per seed and keep the best model.
_SEEDS = (1, 2, 3)


def _standardise_measures(seasons: DataFrame) -> Column:
    """Return the style measures as an array of z-scores. Constant measures become 0."""
    moments = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in STYLE_MEASURES
    ]
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(STYLE_MEASURES, seasons.agg(*moments).first())
    ]
    return F.array(*z_scores)


def _with_cluster(seasons: DataFrame) -> DataFrame:
    """Assign each row's ``point`` to a ``cluster``, fitting on distinct points weighted by count."""
    points, point_count = materialize_and_count(
        seasons.groupBy(*STYLE_MEASURES, "point").count()
    )
    if point_count < 2:
        return seasons.withColumn("cluster", F.lit(0))

    features = array_to_vector(F.col("point"))
    train_df = in_fixed_order(points, point_count, *STYLE_MEASURES).withColumn(
        "features", features
    )
    k_means = KMeans(
        k=min(_NUM_STYLES, point_count),
        predictionCol="cluster",
        weightCol="count",
        # One initialization step per additional centroid finds enough even with very few points.
        initSteps=_NUM_STYLES - 1,
        maxIter=200,
        tol=0.005,
    )
    fit_tasks = [
        partial(k_means.fit, train_df, {k_means.seed: seed}) for seed in _SEEDS
    ]
    models = run_concurrently(seasons.sparkSession, *fit_tasks)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / point_count, 9)
    )
    return best_model.transform(seasons.withColumn("features", features))


def cluster_playing_styles(
    players: DataFrame, min_games: int
) -> tuple[DataFrame, DataFrame]:
    """Return the style of each complete player summary and each style's centroid in original units.

    Styles are numbered in centroid order, fewest kills first.
    """
    seasons = materialize(
        players.where(F.col("games") >= min_games)
        .dropna(subset=STYLE_MEASURES)
        .select(*PLAYERS.key, *(F.col(name).cast("double") for name in STYLE_MEASURES))
    )
    clustered = _with_cluster(
        seasons.withColumn("point", _standardise_measures(seasons))
    )

    # There are at most five centroids, so an unpartitioned window and a broadcast are safe.
    mean_point = F.array(
        *(F.avg(F.get("point", index)) for index in range(len(STYLE_MEASURES)))
    )
    means = [F.avg(name).alias(name) for name in STYLE_MEASURES]
    centroids = materialize(
        clustered.groupBy("cluster")
        .agg(F.count("*").alias("player_seasons"), mean_point.alias("centre"), *means)
        .withColumn("style_no", F.row_number().over(Window.orderBy(*STYLE_MEASURES)))
    )
    styles = clustered.join(
        F.broadcast(centroids.select("cluster", "style_no", "centre")), "cluster"
    )
    deltas = F.zip_with("point", "centre", lambda value, mean: value - mean)
    return (
        styles.select(
            *PLAYERS.key, "style_no", F.sqrt(dot(deltas, deltas)).alias("distance")
        ),
        centroids.select("style_no", "player_seasons", *STYLE_MEASURES),
    )


def player_style_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster player seasons into five playing styles, and store their centroids."""
    lake = Lake(spark, data_dir, **options)
    styles, centroids = cluster_playing_styles(
        Relations(lake).players, lake.settings.min_player_games
    )
    lake.store("ml", "style_centres", centroids)
    return styles
