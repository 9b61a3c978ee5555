"""Player analytics: careers, transfers, leaderboards and similarity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.domain import SPLITS
from matchlake.functions.cells import season_number
from matchlake.functions.measures import kda_ratio, takedowns, weighted_mean
from matchlake.lake import Lake
from matchlake.models.relations import Relations
from matchlake.operators.neighbours import nearest_neighbours
from matchlake.operators.sequences import numbered, runs

_LEADERBOARD_SIZE = 10
_NUM_SIMILAR_PLAYERS = 5


def aggregate_player_careers(players: DataFrame) -> DataFrame:
    """Return the latest name and country and game-weighted career stats for each player id."""
    split_stats = players.where(F.col("split").isin(*SPLITS)).withColumns(
        {
            "season_no": season_number(F.col("season")),
            "split_no": F.array_position(F.lit(list(SPLITS)), F.col("split")),
        }
    )
    latest = F.min(
        F.struct(
            -F.col("season_no"), -F.col("split_no"), "player_name", "season", "country"
        )
    )
    games_played = F.when(F.col("games") > 0, F.col("games"))
    return (
        split_stats.dropna(subset=["player_id", "season_no"])
        .groupBy("player_id")
        .agg(
            latest["player_name"].alias("player_name"),
            latest["country"].alias("country"),
            F.count_distinct("player_name").alias("names"),
            F.min("season_no").alias("first_season"),
            F.max("season_no").alias("last_season"),
            F.coalesce(F.sum(games_played), F.lit(0)).alias("games"),
            *(
                weighted_mean(F.col(name), games_played).alias(name)
                for name in ("winrate", "kda")
            ),
        )
    )


def player_career_totals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute career stats per player id, with the chronologically latest name and country."""
    return aggregate_player_careers(Relations(Lake(spark, data_dir, **options)).players)


def compute_team_stints(player_facts: DataFrame) -> DataFrame:
    """Group a player's consecutive dated games for a team into stints, each linked to the next."""
    dated_games = player_facts.where(F.col("match_date").isNotNull())
    return runs(
        dated_games, ["player_name"], ["match_date", "game_url", "team"], "team"
    ).select(
        "player_name",
        F.col("run_no").alias("stint_no"),
        "team",
        F.col("length").alias("games"),
        F.col("first").alias("first_game"),
        F.col("last").alias("last_game"),
        F.col("next_first").alias("valid_to"),
        F.col("next_value").alias("next_team"),
    )


def player_team_stints(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build each player's team history as validity periods, showing transfers and returns."""
    return compute_team_stints(
        Relations(Lake(spark, data_dir, **options)).player_game_facts
    )


def build_leaderboards(player_facts: DataFrame, min_games: int) -> DataFrame:
    """Return the top ten qualified players by KDA for each season and region.

    Each row includes the exact median KDA of all qualified players in that season and region.
    """
    group_keys = ["season", "region"]
    qualified = (
        player_facts.dropna(subset=[*group_keys, "kills", "deaths", "assists"])
        .groupBy(*group_keys, "player_name")
        .agg(
            F.count("*").alias("games"),
            kda_ratio(F.sum(takedowns()), F.sum("deaths")).alias("kda"),
        )
        .where(F.col("games") >= min_games)
    )
    position = F.col("position")
    is_top_n = position <= _LEADERBOARD_SIZE
    is_median_row = F.abs(2 * position - F.col("group_size") - 1) <= 1
    median = F.avg(F.when(is_median_row, F.col("kda"))).over(
        Window.partitionBy(*group_keys)
    )
    return (
        numbered(qualified, group_keys, [F.desc("kda"), F.desc("games"), "player_name"])
        .where(is_top_n | is_median_row)
        .withColumn("median_kda", median)
        .where(is_top_n)
        .select(
            *group_keys,
            position.cast("int").alias("place"),
            "player_name",
            "games",
            "kda",
            "median_kda",
        )
    )


def player_leaderboards(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the top ten players by kill-death-assist ratio in each season and region."""
    lake = Lake(spark, data_dir, **options)
    return build_leaderboards(
        Relations(lake).player_game_facts, lake.settings.min_player_games
    )


def find_similar_players(player_facts: DataFrame, min_games: int) -> DataFrame:
    """Find each player's five nearest neighbours by champion pick counts.

    Only players with at least ``min_games`` games are compared.
    """
    pick_counts = (
        player_facts.dropna(subset="champion")
        .groupBy(F.col("player_name").alias("item"), F.col("champion").alias("feature"))
        .agg(F.count("*").alias("weight"))
    )
    return nearest_neighbours(
        pick_counts, _NUM_SIMILAR_PLAYERS, min_total=min_games
    ).toDF("player_name", "place", "similar_player", "similarity")


def approx_similar_players(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find five players with a similar champion pool for each player with enough games."""
    lake = Lake(spark, data_dir, **options)
    return find_similar_players(
        Relations(lake).player_game_facts, lake.settings.min_player_games
    )
