"""Fact tables for decided games, built without join fan-out.

Sides and context are left joined from aggregates that are unique on the join key. Catalyst prunes
these joins, and their scans, from any query that does not use their columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.domain import LOSS, MISSING, SIDES, WIN
from matchlake.functions.cells import null_if_missing
from matchlake.functions.measures import takedowns
from matchlake.operators.dedup import nulls_last, min_row_per_key, top_n_per_key
from matchlake.operators.joins import join_skewed, hint_no_broadcast

TEAM_GAME_KEY = ["game_url", "team"]
_COUNT_COLUMNS = ["kills", "towers", "dragons", "barons", "gold"]
_FIRST_OBJECTIVE_COLUMNS = ["first_blood", "first_tower"]
_CONTEXT_COLUMNS = ["tournament", "patch", "match_date", "season", "region"]


def _is_decided() -> Column:
    """Return an aggregate that checks a game has exactly two team rows, one win and one loss."""
    wins, losses = (F.count_if(F.col("result") == result) for result in (WIN, LOSS))
    return (F.count("*") == 2) & (wins == 1) & (losses == 1)


def _struct_from_template(
    alias: str, template: str, field_names: Sequence[str]
) -> Column:
    """Build a struct by formatting the SQL template with each field name."""
    return F.struct(
        *(F.expr(f"{template.format(name)} AS {name}") for name in field_names)
    ).alias(alias)


def decided_games(games: DataFrame, *columns: str | Column) -> DataFrame:
    """Pivot to one row per decided game, with team columns in ``winner`` and ``loser`` structs."""
    team_rows = games.select("game_url", "result", *columns)
    field_names = team_rows.columns[2:]
    result_by_team = {"winner": WIN, "loser": LOSS}
    # Aggregate each column separately so Catalyst can prune the unused ones.
    agg_exprs = [
        F.expr(f"max(if(result = '{result}', {name}, NULL)) AS {team}_{name}")
        for team, result in result_by_team.items()
        for name in field_names
    ]
    return (
        team_rows.groupBy("game_url")
        .agg(_is_decided().alias("decided"), *agg_exprs)
        .where("decided")
        .select(
            "game_url",
            *(
                _struct_from_template(team, team + "_{0}", field_names)
                for team in result_by_team
            ),
        )
    )


def explode_team_perspectives(decided_df: DataFrame) -> DataFrame:
    """Explode each decided game to two team rows with ``win``, ``own`` and ``other`` (opponent)."""
    field_names = decided_df.schema["winner"].dataType.names
    return decided_df.withColumn("win", F.explode(F.lit([True, False]))).select(
        *decided_df.drop("winner", "loser").columns,
        "win",
        _struct_from_template("own", "if(win, winner.{0}, loser.{0})", field_names),
        _struct_from_template("other", "if(win, loser.{0}, winner.{0})", field_names),
    )


def undecided_rows(games: DataFrame) -> DataFrame:
    """Return the team rows of games with a missing team, extra teams or no single winner."""
    game_status = games.groupBy("game_url").agg(_is_decided().alias("decided"))
    return join_skewed(
        games, game_status.where(~F.col("decided")), ["game_url"], "semi"
    )


def with_side(team_rows: DataFrame, player_games: DataFrame) -> DataFrame:
    """Add each team's ``side`` from its player rows, or null if it is missing or conflicting."""
    has_blue, has_red = (F.count_if(F.col("team_side") == side) > 0 for side in SIDES)
    side = F.when(has_blue & ~has_red, SIDES[0]).when(has_red & ~has_blue, SIDES[1])
    sides = player_games.groupBy(*TEAM_GAME_KEY).agg(side.alias("side"))
    return team_rows.join(hint_no_broadcast(sides), TEAM_GAME_KEY, "left")


def team_facts(
    games: DataFrame, player_games: DataFrame, context: DataFrame
) -> DataFrame:
    """Return one row per decided game and team, with opponent, side, objectives and context."""
    team_rows = explode_team_perspectives(
        decided_games(games, "team", *_COUNT_COLUMNS, *_FIRST_OBJECTIVE_COLUMNS)
    ).select(
        "game_url",
        "win",
        "own.*",
        F.col("other.team").alias("opponent"),
        (F.col("own.gold").cast("bigint") - F.col("other.gold")).alias("gold_diff"),
    )
    return with_side(team_rows.join(context, "game_url", "left"), player_games).select(
        *TEAM_GAME_KEY,
        "opponent",
        "win",
        "side",
        *_COUNT_COLUMNS,
        "gold_diff",
        *_FIRST_OBJECTIVE_COLUMNS,
        *_CONTEXT_COLUMNS,
    )


def player_facts(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return one row per named player and decided game, with the result and kill participation.

    ``player_games`` may still contain duplicate keys. This selects the same row that staging
    would, so the largest table does not need to be deduplicated twice.
    """
    named_rows = player_games.where(F.col("player_name") != MISSING).drop("extras")
    player_rows = min_row_per_key(
        named_rows, [*TEAM_GAME_KEY, "player_name"], nulls_last("game_number"), head=3
    )
    team_columns = ["win", "match_date", "season", "region"]
    team_rows = team_games.select(
        *TEAM_GAME_KEY, F.col("kills").alias("team_kills"), *team_columns
    )
    return join_skewed(player_rows, hint_no_broadcast(team_rows), TEAM_GAME_KEY).select(
        *TEAM_GAME_KEY,
        "player_name",
        null_if_missing(F.col("champion")).alias("champion"),
        "kills",
        "deaths",
        "assists",
        "cs",
        F.try_divide(takedowns(), "team_kills").alias("kill_participation"),
        *team_columns,
    )


def lineups(player_rows: DataFrame, max_size: int, *team_columns: str) -> DataFrame:
    """Collect a sorted ``players`` array per game and team, keeping the given team-level columns.

    Arrays are truncated to ``max_size + 1`` players, so oversized lineups can be detected without
    collecting all of their players into one row.
    """
    capped_players = top_n_per_key(
        player_rows, TEAM_GAME_KEY, ["player_name"], max_size + 1
    )
    return capped_players.groupBy(*TEAM_GAME_KEY, *team_columns).agg(
        F.sort_array(F.collect_list("player_name")).alias("players")
    )
