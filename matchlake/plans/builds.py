"""Build one model: publish an intermediate view, or overwrite a dimension, fact table or mart."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.lake import Lake
from matchlake.models.drafts import malformed_drafts
from matchlake.models.facts import undecided_rows
from matchlake.models.relations import Relations
from matchlake.operators.parallel import run_concurrently
from matchlake.sources.scratch import materialize


def player_games_enriched(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish player-game rows enriched with tournament, patch, date, season and region."""
    lake = Lake(spark, data_dir, **options)
    return lake.publish("player_games_enriched", Relations(lake).player_games_enriched)


def player_champion_pools(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each player's recent games, wins and averages per team, side and champion."""
    lake = Lake(spark, data_dir, **options)
    return lake.publish("player_champion_pools", Relations(lake).player_champion_pools)


def team_draft_tendencies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish how often each team recently picked and banned each champion."""
    lake = Lake(spark, data_dir, **options)
    return lake.publish("team_draft_tendencies", Relations(lake).team_draft_tendencies)


def current_rosters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each team's five-player roster, derived from the current season's games."""
    lake = Lake(spark, data_dir, **options)
    return lake.publish("current_rosters", Relations(lake).current_rosters)


def dim_player(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the player dimension with a stable key, country and position."""
    return Relations(Lake(spark, data_dir, **options)).store("dim_player")


def game_context(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return exactly one match, tournament, season and region for each game listed in a match."""
    return Relations(Lake(spark, data_dir, **options)).game_context


def team_game_facts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write one row per decided game and team, and quarantine rows from undecided games."""
    lake = Lake(spark, data_dir, **options)
    relations = Relations(lake)
    relations.games = materialize(relations.games)
    facts, _ = run_concurrently(
        spark,
        lambda: relations.store("team_game_facts"),
        lambda: lake.set_aside("undecided_games", undecided_rows(relations.games)),
    )
    return facts


def player_game_facts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write one row per named player and decided game, with result and kill participation."""
    return Relations(Lake(spark, data_dir, **options)).store("player_game_facts")


def draft_actions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return picks and bans with canonical champion names, and quarantine malformed lists."""
    lake = Lake(spark, data_dir, **options)
    relations = Relations(lake)
    relations.games = materialize(relations.games)
    lake.set_aside("malformed_drafts", malformed_drafts(relations.games))
    return relations.draft_actions


def player_season_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write summaries for players who meet the minimum game count in a season and split."""
    return Relations(Lake(spark, data_dir, **options)).store("player_season_stats")


def team_season_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write win rates, objective control and gold for teams with enough games in a split."""
    return Relations(Lake(spark, data_dir, **options)).store("team_season_stats")


def match_results(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write one row per match with its teams, winner, score, patch and date."""
    return Relations(Lake(spark, data_dir, **options)).store("match_results")


def game_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write team-game rows joined to matches on the game id in the match URL."""
    return Relations(Lake(spark, data_dir, **options)).store("game_stats")


def player_game_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write each player's per-game statistics, including the kill-death-assist (KDA) ratio."""
    return Relations(Lake(spark, data_dir, **options)).store("player_game_stats")


def draft_picks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write one row per champion pick, with the pick order and game result."""
    return Relations(Lake(spark, data_dir, **options)).store("draft_picks")


def draft_bans(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write one row per champion ban, with the ban order."""
    return Relations(Lake(spark, data_dir, **options)).store("draft_bans")


def champion_meta(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write pick, ban, presence and win rates per champion, season, region and patch."""
    return Relations(Lake(spark, data_dir, **options)).store("champion_meta")


def player_champion_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write each player's statistics per champion, team, season and region."""
    return Relations(Lake(spark, data_dir, **options)).store("player_champion_stats")


def player_bans_against(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write opponent bans targeting each player's position, with each champion's share."""
    return Relations(Lake(spark, data_dir, **options)).store("player_bans_against")
