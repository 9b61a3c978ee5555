"""Team analytics: standings, head-to-head records, recent form, lineups and all-time stats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.domain import TEAM_SIZE
from matchlake.functions.cells import forgiving_number, null_if_missing
from matchlake.functions.measures import weighted_mean
from matchlake.lake import Lake
from matchlake.models.facts import lineups
from matchlake.models.relations import Relations
from matchlake.models.summaries import exclude_season_totals
from matchlake.operators.joins import join_skewed
from matchlake.operators.sequences import look_back, numbered
from matchlake.sources.schemas import TEAM_MEASURES
from matchlake.sources.scratch import materialize

_FORM_WINDOW_GAMES = 10


def compute_standings(matches: DataFrame) -> DataFrame:
    """Compute each team's wins, losses and rank per tournament. Tied records share a rank.

    The ranking window runs over a tournament's distinct win-loss records, so it stays small
    regardless of the number of teams.
    """
    decided = matches.where(
        (F.col("tournament") != "")
        & (null_if_missing(F.col("winner")) != null_if_missing(F.col("loser")))
    )
    is_win = F.col("outcome") == "winner"
    records = (
        decided.unpivot("tournament", ["winner", "loser"], "outcome", "team")
        .groupBy("tournament", "team")
        .agg(F.count_if(is_win).alias("wins"), F.count_if(~is_win).alias("losses"))
    )
    rank_window = Window.partitionBy("tournament").orderBy(F.desc("wins"), "losses")
    teams_ahead = F.sum("count").over(rank_window) - F.col("count")
    ranks = (
        records.groupBy("tournament", "wins", "losses")
        .count()
        .withColumn("ahead", teams_ahead)
    )
    return records.join(ranks, ["tournament", "wins", "losses"]).select(
        "tournament",
        "team",
        "wins",
        "losses",
        (F.col("wins") / (F.col("wins") + F.col("losses"))).alias("win_rate"),
        (F.col("ahead") + 1).cast("int").alias("place"),
    )


def tournament_standings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each tournament's standings from its decided matches."""
    return compute_standings(Relations(Lake(spark, data_dir, **options)).matches)


def compute_head_to_head(team_facts: DataFrame) -> DataFrame:
    """Compute head-to-head records from the perspective of the team whose name sorts first."""
    winner = F.when(F.col("win"), F.col("team")).otherwise(F.col("opponent"))
    sort_key = F.when(
        F.col("match_date").isNotNull(), F.struct("match_date", "game_url")
    )
    return (
        team_facts.where(F.col("team") < F.col("opponent"))
        .groupBy(F.col("team").alias("team_a"), F.col("opponent").alias("team_b"))
        .agg(
            F.count("*").alias("games"),
            F.count_if("win").alias("wins_a"),
            F.count_if(~F.col("win")).alias("wins_b"),
            F.avg("gold_diff").alias("avg_gold_diff"),
            F.min("match_date").alias("first_meeting"),
            F.max("match_date").alias("last_meeting"),
            F.max_by(winner, sort_key).alias("last_winner"),
        )
    )


def head_to_head_records(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the all-time game record for each pair of teams that have played each other."""
    return compute_head_to_head(
        Relations(Lake(spark, data_dir, **options)).team_game_facts
    )


def compute_recent_form(team_facts: DataFrame) -> DataFrame:
    """Compute each team's form, streak and rest days per dated game, using only earlier games."""
    dated_games = team_facts.select(
        "team", "game_url", "match_date", "win", "gold_diff"
    ).where(F.col("match_date").isNotNull())
    is_win = F.col("win")
    history = look_back(
        numbered(dated_games, ["team"], ["match_date", "game_url"]),
        ["team"],
        _FORM_WINDOW_GAMES,
        recent={
            "recent_win_rate": F.avg(is_win.cast("int")),
            "recent_gold_diff": F.avg("gold_diff"),
            "previous_date": F.max("match_date"),
        },
        last_seen={"last_win": is_win, "last_loss": ~is_win},
    )
    return history.select(
        "team",
        "game_url",
        "match_date",
        (F.col("position") - 1).alias("games_before"),
        "recent_win_rate",
        "recent_gold_diff",
        (F.col("last_win") - F.col("last_loss")).alias("streak"),
        F.datediff("match_date", "previous_date").alias("rest_days"),
    )


def team_recent_form(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each team's recent form and streak before each game."""
    return compute_recent_form(
        Relations(Lake(spark, data_dir, **options)).team_game_facts
    )


def aggregate_lineup_results(player_facts: DataFrame) -> DataFrame:
    """Aggregate games, wins, date range and share of team games for each five-player lineup."""
    player_cols = [
        F.get("players", index).alias(f"player_{index + 1}")
        for index in range(TEAM_SIZE)
    ]
    records = materialize(
        lineups(player_facts, TEAM_SIZE, "win", "match_date")
        .where(F.size("players") == TEAM_SIZE)
        .groupBy("team", *player_cols)
        .agg(
            F.count("*").alias("games"),
            F.count_if("win").alias("wins"),
            F.min("match_date").alias("first_game"),
            F.max("match_date").alias("last_game"),
        )
    )
    totals = records.groupBy("team").agg(F.sum("games").alias("team_games"))
    return join_skewed(records, totals, ["team"]).select(
        *records.columns, (F.col("games") / F.col("team_games")).alias("team_share")
    )


def lineup_records(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the record of every five-player lineup that a team has fielded."""
    return aggregate_lineup_results(
        Relations(Lake(spark, data_dir, **options)).player_game_facts
    )


def aggregate_team_careers(teams: DataFrame) -> DataFrame:
    """Aggregate per-split summaries into all-time game counts and game-weighted means."""
    games = F.col("games")
    return (
        exclude_season_totals(teams)
        .where(games > 0)
        .groupBy("team_name")
        .agg(
            F.count_distinct("season").alias("seasons"),
            F.sum(games).alias("games"),
            *(
                weighted_mean(F.col(name), games).alias(name)
                for name in ("winrate", "gpm", "game_duration")
            ),
        )
    )


def team_career_totals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each team's all-time stats from the source site's summaries, weighted by games."""
    return aggregate_team_careers(Relations(Lake(spark, data_dir, **options)).teams)


def unpivot_measures(raw_teams: DataFrame) -> DataFrame:
    """Unpivot raw rows with a team name into one row per measure, parsing values leniently."""
    return (
        raw_teams.where(F.col("name") != "")
        .withColumnRenamed("name", "team_name")
        .unpivot(
            ["team_name", "season", "split"], TEAM_MEASURES, "measure", "measure_value"
        )
        .withColumn("measure_value", forgiving_number(F.col("measure_value")))
    )


def team_measures_long(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Unpivot the raw team table to long format: one value per team, period and measure."""
    return unpivot_measures(Lake(spark, data_dir, **options).read("raw_teams"))
