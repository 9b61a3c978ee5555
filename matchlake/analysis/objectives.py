"""Win rates by side and map objective."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.domain import SIDES
from matchlake.functions.lists import parse_list
from matchlake.functions.measures import win_record_aggs
from matchlake.lake import Lake
from matchlake.models.facts import decided_games, explode_team_perspectives, with_side
from matchlake.models.relations import Relations

# Maps each advantage to the column to compare. The team with the greater value has the advantage.
_ADVANTAGES = {
    "blue_side": "is_blue",
    "first_blood": "first_blood",
    "first_tower": "first_tower",
    "more_dragons": "dragons",
    "more_barons": "barons",
}


def compute_advantage_win_rates(
    games: DataFrame, player_games: DataFrame, context: DataFrame
) -> DataFrame:
    """Compute the win rate of teams with each advantage, by season and region."""
    team_rows = with_side(games, player_games).withColumn(
        "is_blue", F.col("side") == SIDES[0]
    )
    win_flags = {}
    for advantage, column in _ADVANTAGES.items():
        winner_value = F.col("winner")[column]
        loser_value = F.col("loser")[column]
        win_flags[advantage] = F.when(
            winner_value != loser_value, winner_value > loser_value
        )
    return (
        decided_games(team_rows, *_ADVANTAGES.values())
        .withColumns(win_flags)
        .join(context, "game_url", "left")
        .unpivot(["season", "region"], list(_ADVANTAGES), "advantage", "win")
        .dropna(subset="win")
        .groupBy("season", "region", "advantage")
        .agg(*win_record_aggs())
    )


def side_objective_win_rates(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute win rates for blue side, first blood, first tower and objective leads."""
    relations = Relations(Lake(spark, data_dir, **options))
    return compute_advantage_win_rates(
        relations.games, relations.player_games, relations.game_context
    )


def compute_dragon_win_rates(games: DataFrame, context: DataFrame) -> DataFrame:
    """Compute win rates by season, dragon type and how many of that type a team took."""
    dragons = F.col("own.taken")
    times_taken = F.size(dragons) - F.size(
        F.array_remove(dragons, F.col("dragon_type"))
    )
    decided = decided_games(games, parse_list(F.col("dragon_types")).alias("taken"))
    return (
        explode_team_perspectives(decided.join(context, "game_url", "left"))
        .withColumn("dragon_type", F.explode(F.array_except(dragons, F.lit([""]))))
        .groupBy("season", "dragon_type", times_taken.alias("times_taken"))
        .agg(*win_record_aggs("team_games"))
    )


def dragon_type_win_rates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute win rates by dragon type and number taken."""
    relations = Relations(Lake(spark, data_dir, **options))
    return compute_dragon_win_rates(relations.games, relations.game_context)
