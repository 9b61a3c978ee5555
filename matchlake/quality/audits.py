"""Cross-table consistency checks and reconciliations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.domain import MISSING, SIDES, TEAM_SIZE
from matchlake.functions.cells import series_score
from matchlake.functions.lists import parse_list
from matchlake.lake import Lake
from matchlake.models.relations import Relations
from matchlake.models.summaries import exclude_season_totals
from matchlake.sources.pages import is_usable


def find_partially_loaded_games(
    games: DataFrame, player_games: DataFrame, pages: DataFrame
) -> DataFrame:
    """Find games without exactly two team and ten player rows, flagging those with a saved page."""
    game_refs = (
        games.select("game_url", F.lit("team").alias("source"))
        .union(player_games.select("game_url", F.lit("player")))
        .union(pages.where(is_usable("html")).select("url", F.lit("page")))
    )
    team_count, player_count, page_count = (
        F.count_if(F.col("source") == name) for name in ("team", "player", "page")
    )
    issue_type = (
        F.when(team_count + player_count == 0, None)
        .when(team_count == 0, "no_teams")
        .when(player_count == 0, "no_players")
        .when(
            (team_count != len(SIDES)) | (player_count != len(SIDES) * TEAM_SIZE),
            "wrong_count",
        )
    )
    return (
        game_refs.groupBy("game_url")
        .agg(
            team_count.alias("team_rows"),
            player_count.alias("player_rows"),
            issue_type.alias("problem"),
            (page_count > 0).alias("has_page"),
        )
        .dropna(subset="problem")
    )


def incomplete_games(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report games left partially loaded by interrupted runs or malformed pages.

    ``has_page`` indicates whether a saved page is available for reprocessing.
    """
    lake = Lake(spark, data_dir, **options)
    relations = Relations(lake)
    return find_partially_loaded_games(
        relations.games, relations.player_games, lake.read("game_pages")
    )


def audit_scores(matches: DataFrame) -> DataFrame:
    """Parse each match's score and check it against the winner and the number of listed games."""
    team1_wins = F.col("wins.team1_wins")
    team2_wins = F.col("wins.team2_wins")
    game_count = F.array_size(
        F.array_except(parse_list(F.col("game_urls")), F.lit([""]))
    )
    expected_winner = (
        F.when(team1_wins > team2_wins, F.col("team1"))
        .when(team1_wins < team2_wins, F.col("team2"))
        .otherwise(MISSING)
    )
    return matches.withColumns(
        {"wins": series_score(F.col("score")), "games_listed": game_count}
    ).select(
        "match_name",
        "tournament",
        "match_date",
        team1_wins,
        team2_wins,
        "games_listed",
        F.col("games_listed")
        .eqNullSafe(team1_wins.cast("bigint") + team2_wins)
        .alias("games_agree"),
        (F.col("winner") == expected_winner).eqNullSafe(True).alias("winner_agrees"),
    )


def match_score_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check each match's score against its stated winner and the games it lists."""
    return audit_scores(Relations(Lake(spark, data_dir, **options)).matches)


def reconcile_game_counts(players: DataFrame, player_facts: DataFrame) -> DataFrame:
    """Compare game counts per player and season between the site's summaries and loaded facts."""
    reported = exclude_season_totals(players).select(
        "player_name", "season", F.coalesce("games", F.lit(0)).alias("reported")
    )
    loaded = player_facts.select("player_name", "season", F.lit(1).alias("counted"))
    reported_count = F.sum("reported")
    loaded_count = F.count("counted")
    status = (
        F.when(loaded_count == 0, "site_only")
        .when(reported_count.isNull(), "loaded_only")
        .when(reported_count == loaded_count, "equal")
        .otherwise("differs")
    )
    return (
        reported.unionByName(loaded, allowMissingColumns=True)
        .dropna(subset="season")
        .groupBy("player_name", "season")
        .agg(
            F.coalesce(reported_count, F.lit(0)).alias("site_games"),
            loaded_count.alias("loaded_games"),
            status.alias("verdict"),
        )
    )


def season_stats_reconciliation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Reconcile site-reported and loaded game counts per player and season."""
    relations = Relations(Lake(spark, data_dir, **options))
    return reconcile_game_counts(relations.players, relations.player_game_facts)
