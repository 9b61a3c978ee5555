"""Explode picks and bans from team rows and aggregate them by team and by patch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.domain import UNUSED_BAN
from matchlake.functions.lists import (
    is_malformed_list,
    parse_list,
    parse_list_lenient,
    split_list,
)
from matchlake.functions.measures import is_win, rate
from matchlake.operators.joins import join_skewed, hint_no_broadcast

PICK = "pick"
BAN = "ban"
_GAME = "game"
META_CONTEXT = ["season", "region", "patch"]


def _explode_draft_lists(games: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Unpivot each team row to one row per action, with that action's list in ``listed``."""
    stack_args = [
        arg for action in actions for arg in (F.lit(action), F.col(f"{action}s"))
    ]
    stacked = F.stack(F.lit(len(actions)), *stack_args).alias("action", "listed")
    return games.select("*", stacked).drop("picks", "bans")


def parse_champion_list(list_col: Column, true_names: bool) -> Column:
    """Parse a pick or ban list into an array of champion names.

    With ``true_names``, names are preserved. Otherwise the marts' legacy parsing applies (see
    ``split_list``). In both modes, malformed lists are parsed on a best-effort basis.
    """
    return parse_list_lenient(list_col) if true_names else split_list(list_col)


def _explode_draft_entries(
    games: DataFrame, actions: Sequence[str], champions: Column, unused_ban: str
) -> DataFrame:
    return (
        _explode_draft_lists(games, actions)
        .select("*", F.posexplode(champions).alias("slot", "champion"))
        .where(~F.col("champion").isin("", unused_ban))
        .withColumn("slot", F.col("slot") + 1)
        .drop("listed")
    )


def draft_entries(games: DataFrame) -> DataFrame:
    """Explode team rows to one row per pick or ban, adding ``action``, ``slot`` and ``champion``.

    Malformed lists are skipped. Unused bans occupy a slot but produce no row. Join any context
    before calling this, since each team row fans out to ten entries.
    """
    return _explode_draft_entries(
        games, (PICK, BAN), parse_list(F.col("listed")), UNUSED_BAN
    )


def mart_entries(
    games: DataFrame, true_names: bool, actions: Sequence[str]
) -> DataFrame:
    """Like ``draft_entries``, but limited to ``actions`` and using ``parse_champion_list``."""
    unused_ban = UNUSED_BAN if true_names else UNUSED_BAN.replace(" ", "")
    return _explode_draft_entries(
        games, actions, parse_champion_list(F.col("listed"), true_names), unused_ban
    )


def malformed_drafts(games: DataFrame) -> DataFrame:
    """Return the non-empty pick and ban lists that cannot be parsed."""
    draft_lists = _explode_draft_lists(
        games.select("game_url", "team", "picks", "bans"), (PICK, BAN)
    )
    return draft_lists.where(is_malformed_list(F.col("listed")))


def drafted_champions(list_col: Column) -> Column:
    """Return the sorted, distinct champions in a pick or ban list, with names preserved."""
    return F.sort_array(F.array_except(parse_list(list_col), F.lit(["", UNUSED_BAN])))


def team_drafts(games: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the distinct ``champions`` and the ``win`` flag for each team row that has picks."""
    # Explode an array of zero or one elements to drop empty drafts without parsing the list twice.
    non_empty_drafts = F.filter(
        F.array(drafted_champions(F.col("picks"))), lambda draft: F.size(draft) > 0
    )
    return games.select(
        *passthrough_columns,
        F.explode(non_empty_drafts).alias("champions"),
        is_win(F.col("result")).alias("win"),
    )


def primary_roles(champ_roles: DataFrame) -> DataFrame:
    """Return the primary role lookup with ``champion`` as its join key."""
    return champ_roles.select(F.col("champion_name").alias("champion"), "primary_role")


def pick_rows(games: DataFrame, true_names: bool = False) -> DataFrame:
    """Return one row per pick, with the pick order and game result."""
    return mart_entries(games, true_names, [PICK]).select(
        "game_url",
        "team",
        "result",
        "champion",
        F.col("slot").alias("pick_order"),
        is_win(F.col("result")).cast("int").alias("win"),
    )


def ban_rows(games: DataFrame, true_names: bool = False) -> DataFrame:
    """Return one row per ban, with the ban order and banning team."""
    return mart_entries(games, true_names, [BAN]).select(
        "game_url", "team", "result", "champion", F.col("slot").alias("ban_order")
    )


def action_rows(games: DataFrame, champ_roles: DataFrame) -> DataFrame:
    """Return all picks and bans, with champion names that match player rows and the role lookup."""
    return (
        draft_entries(games.withColumn("win", is_win(F.col("result"))))
        .join(primary_roles(champ_roles), "champion", "left")
        .select("game_url", "team", "action", "slot", "champion", "win", "primary_role")
    )


def draft_count_aggregates() -> list[Column]:
    """Return aggregates over draft entries: ``picks``, ``bans`` and ``wins`` (winning picks)."""
    is_pick = F.col("action") == PICK
    return [
        F.count_if(is_pick).alias("picks"),
        F.count_if(~is_pick).alias("bans"),
        F.count_if(is_pick & is_win(F.col("result"))).alias("wins"),
    ]


def _draft_counts_with_total(
    team_rows: DataFrame,
    true_names: bool,
    group_keys: Sequence[str],
    *extra_keys: Column,
) -> DataFrame:
    """Compute draft counts per group and champion, with the group's ``total`` of distinct games.

    Each team row gets a sentinel entry for its game, so one pass counts both entries and games.
    A window over each group's few aggregated rows then adds the total to the champion rows.
    """
    is_sentinel = F.col("action") == _GAME
    rows_with_sentinel = team_rows.withColumn(f"{_GAME}s", F.lit(f"['{_GAME}']"))
    game_count = F.count_distinct(F.when(is_sentinel, F.col("game_url")))
    return (
        mart_entries(rows_with_sentinel, true_names, [PICK, BAN, _GAME])
        .groupBy(
            *group_keys,
            F.when(~is_sentinel, F.col("champion")).alias("champion"),
            *extra_keys,
        )
        .agg(*draft_count_aggregates(), game_count.alias("games"))
        .withColumn("total", F.sum("games").over(Window.partitionBy(*group_keys)))
        .where(F.col("champion").isNotNull())
    )


def draft_tendencies(
    games: DataFrame,
    player_games: DataFrame,
    listings: DataFrame,
    seasons: Sequence[str],
    true_names: bool = False,
) -> DataFrame:
    """Compute pick, ban and win statistics per team and champion for the given seasons.

    Only games in which the team has player rows are included. If a game is listed in two of the
    seasons, its picks and bans are counted twice but the game itself is counted once.
    """
    game_seasons = listings.where(F.col("season").isin(*seasons)).select(
        "game_url", "season"
    )
    team_games = player_games.select("game_url", "team").distinct()
    appearances = join_skewed(
        team_games, hint_no_broadcast(game_seasons.distinct()), ["game_url"]
    )
    team_rows = appearances.join(hint_no_broadcast(games), ["game_url", "team"], "left")
    return (
        _draft_counts_with_total(team_rows, true_names, ["team"])
        .withColumnRenamed("total", "total_games")
        .select(
            "team",
            "champion",
            F.col("picks").alias("times_picked"),
            F.col("bans").alias("times_banned"),
            F.coalesce(rate(F.col("wins"), F.col("picks")), F.lit(0.0)).alias(
                "pick_win_rate"
            ),
            "total_games",
            rate(F.col("picks"), F.col("total_games")).alias("pick_rate"),
            rate(F.col("bans"), F.col("total_games")).alias("ban_rate"),
        )
    )


def champion_rates(
    games: DataFrame,
    player_games: DataFrame,
    listings: DataFrame,
    true_names: bool = False,
    merge_unknown: bool = False,
) -> DataFrame:
    """Compute pick, ban, presence and win rates per champion, season, region and patch.

    A game with player rows is counted once per context it is listed in; all other games get an
    all-null context. If any context column is null, picks and bans stay in separate rows with null
    pick, ban and presence rates, unless ``merge_unknown`` is set.
    """
    contexts = (
        listings.select("game_url", *META_CONTEXT)
        .distinct()
        .join(hint_no_broadcast(player_games.select("game_url").distinct()), "game_url")
    )
    games_with_context = join_skewed(
        games, hint_no_broadcast(contexts), ["game_url"], "left"
    )

    has_null_context = (
        F.col("season").isNull() | F.col("region").isNull() | F.col("patch").isNull()
    )
    split_by_action = has_null_context & F.lit(not merge_unknown)
    action_key = F.when(split_by_action, F.col("action"))
    counts = _draft_counts_with_total(
        games_with_context, true_names, META_CONTEXT, action_key
    )
    picks = F.col("picks")
    bans = F.col("bans")
    total = F.when(~split_by_action, F.col("total"))
    return counts.select(
        "champion",
        *META_CONTEXT,
        picks.alias("games_picked"),
        bans.alias("games_banned"),
        rate(picks, total).alias("pick_rate"),
        rate(bans, total).alias("ban_rate"),
        rate(picks + bans, total).alias("presence_rate"),
        rate(F.col("wins"), picks).alias("win_rate"),
    )
