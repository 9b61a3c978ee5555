"""Marts that each expose one staging table: season summaries, match results and per-game stats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.domain import ALL
from matchlake.functions.cells import null_if_missing
from matchlake.functions.lists import parse_list
from matchlake.functions.measures import kda_ratio, takedowns
from matchlake.functions.text import game_id
from matchlake.operators.joins import hint_no_broadcast

_PLAYER_SEASON_COLUMNS = (
    "player_name country season split games winrate kda avg_kills avg_deaths avg_assists csm gpm "
    "kp dmg_pct gold_pct dpm gd15 csd15 xpd15 fb_pct penta_kills solo_kills"
).split()
_MATCH_CONTEXT = ["tournament", "match_name", "patch", "match_date", "team1", "team2"]


def exclude_season_totals(summaries: DataFrame) -> DataFrame:
    """Filter out the season total rows, which would double-count every game."""
    return summaries.where(~F.col("split").eqNullSafe(ALL))


def player_seasons(players: DataFrame, min_games: int) -> DataFrame:
    """Return player summaries with at least ``min_games`` games in the season and split."""
    return players.where(F.col("games") >= min_games).select(*_PLAYER_SEASON_COLUMNS)


def team_seasons(
    teams: DataFrame, min_games: int, single_splits_only: bool = False
) -> DataFrame:
    """Return team summaries with at least ``min_games`` games in the season and split."""
    summaries = exclude_season_totals(teams) if single_splits_only else teams
    return summaries.where(F.col("games") >= min_games).drop("extras")


def results(matches: DataFrame, decided_only: bool = False) -> DataFrame:
    """Return matches with a non-null winner. ``decided_only`` also excludes the string ``None``."""
    winner = null_if_missing(F.col("winner")) if decided_only else F.col("winner")
    return matches.where(winner.isNotNull()).drop("match_url", "game_urls", "extras")


def games_with_match(
    games: DataFrame, matches: DataFrame, every_game: bool = False
) -> DataFrame:
    """Left join team rows to matches on game ID.

    A match URL contains only the ID of its first game. With ``every_game``, the IDs in
    ``game_urls`` are matched as well.
    """
    game_ids = F.array(game_id(F.col("match_url")))
    if every_game:
        listed_ids = F.transform(parse_list(F.col("game_urls")), game_id)
        game_ids = F.array_remove(
            F.array_union(game_ids, F.coalesce(listed_ids, game_ids)), ""
        )
    match_games = matches.select(F.explode(game_ids).alias("game_id"), *_MATCH_CONTEXT)
    game_columns = [
        name for name in games.columns if name not in ("game_url", "extras")
    ]
    return (
        games.withColumn("game_id", game_id(F.col("game_url")))
        .join(hint_no_broadcast(match_games), "game_id", "left")
        .select("game_url", *_MATCH_CONTEXT, *game_columns)
    )


def player_lines(player_games: DataFrame) -> DataFrame:
    """Return per-game player stats with the kill-death-assist (KDA) ratio."""
    kda = F.round(kda_ratio(takedowns(), F.col("deaths")), 2)
    return player_games.drop("team", "extras").withColumn("kda_calc", kda)
