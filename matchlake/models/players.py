"""Player models: champion pools, rosters, positions and opponent bans."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from matchlake.domain import TEAM_SIZE
from matchlake.functions.cells import season_number
from matchlake.functions.measures import performance_aggs, rate
from matchlake.models.drafts import (
    BAN,
    mart_entries,
    primary_roles,
    parse_champion_list,
)
from matchlake.models.facts import TEAM_GAME_KEY
from matchlake.operators.dedup import top_n_per_key
from matchlake.operators.joins import join_skewed, hint_no_broadcast
from matchlake.operators.shuffles import by_key, estimate_shuffle_partitions


def _join_game_results(enriched: DataFrame, games: DataFrame, how: str) -> DataFrame:
    player_rows = enriched.where(F.col("champion").isNotNull())
    results = by_key(
        games.select(*TEAM_GAME_KEY, "result"),
        TEAM_GAME_KEY,
        estimate_shuffle_partitions(games),
    )
    # Each task hashes its partition of results (one row per key), so player rows need no sort.
    return player_rows.join(results.hint("shuffle_hash"), TEAM_GAME_KEY, how)


def _repartition_and_group(player_rows: DataFrame, *group_keys: str) -> GroupedData:
    """Repartition by player and champion, then group by ``group_keys``.

    Keys rarely repeat within a task, so map-side partial aggregation would only waste memory.
    The unaggregated rows are shuffled instead.
    """
    return by_key(
        player_rows,
        ["player_name", "champion"],
        estimate_shuffle_partitions(player_rows),
    ).groupBy(*group_keys)


def champion_pools(
    enriched: DataFrame, games: DataFrame, seasons: Sequence[str]
) -> DataFrame:
    """Aggregate per player, team, side and champion over games in ``seasons`` with a team row."""
    player_rows = _join_game_results(
        enriched.where(F.col("season").isin(*seasons)), games, "inner"
    )
    grouped = _repartition_and_group(
        player_rows, "player_name", "team", "team_side", "champion"
    )
    return grouped.agg(*performance_aggs(), F.max("match_date").alias("last_played"))


def champion_records(enriched: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate per player, team, champion, season and region. Unknown results count as losses."""
    player_rows = _join_game_results(enriched, games, "left")
    grouped = _repartition_and_group(
        player_rows, "player_name", "team", "champion", "season", "region"
    )
    return grouped.agg(*performance_aggs())


def rosters(enriched: DataFrame, season: str) -> DataFrame:
    """Assign players to their latest team in the season and keep each team's top five by games."""
    player_team_stats = (
        enriched.where(F.col("season") == season)
        .groupBy("team", "player_name")
        .agg(F.count("*").alias("games_played"), F.max("match_date").alias("last_game"))
    )
    most_recent = F.desc_nulls_last("last_game")
    most_games = F.desc("games_played")
    latest_teams = top_n_per_key(
        player_team_stats, ["player_name"], [most_recent, most_games, "team"], 1
    )
    starters = top_n_per_key(
        latest_teams, ["team"], [most_games, most_recent, "player_name"], TEAM_SIZE
    )
    return starters.drop("place")


def player_dimension(
    pools: DataFrame,
    champ_roles: DataFrame,
    players: DataFrame,
    numeric_seasons: bool = False,
) -> DataFrame:
    """Build the player dimension with a stable surrogate key, latest country and most played role.

    Players who only played champions without a known role are excluded. Seasons are sorted
    lexicographically, which puts S9 after S16, unless ``numeric_seasons`` is set.
    """
    role_games = (
        pools.join(primary_roles(champ_roles), "champion")
        .groupBy("player_name", F.col("primary_role").alias("position"))
        .agg(F.sum("games_played").alias("games"))
    )
    positions = top_n_per_key(
        role_games, ["player_name"], [F.desc("games"), "position"], 1
    )

    numeric_order = (
        [season_number(F.col("season")).desc_nulls_last()] if numeric_seasons else []
    )
    latest_first = [
        *numeric_order,
        F.desc_nulls_last("season"),
        F.asc_nulls_first("country"),
    ]
    # Grouping tells Catalyst the key is unique, so it prunes the join when only positions are read.
    countries = (
        top_n_per_key(players, ["player_name"], latest_first, 1)
        .groupBy("player_name")
        .agg(F.max("country").alias("country"))
    )
    return positions.join(countries, "player_name", "left").select(
        F.md5("player_name").alias("player_key"), "player_name", "country", "position"
    )


def bans_against(
    player_games: DataFrame,
    listings: DataFrame,
    dimension: DataFrame,
    games: DataFrame,
    champ_roles: DataFrame,
    true_names: bool = False,
) -> DataFrame:
    """Count opponent bans of each champion in a player's position, with its share of those bans.

    A game is counted once per season and region it is listed in. Opponent bans are computed as all
    bans in the game minus those of the player's own team. This avoids a self-join, which would
    fan out when many teams share a malformed game URL.
    """
    num_partitions = estimate_shuffle_partitions(player_games, games)
    repartition_by_game = partial(by_key, key=["game_url"], partitions=num_partitions)
    role_columns = ["primary_role", "secondary_role"]
    contexts = repartition_by_game(
        listings.select("game_url", "season", "region")
    ).distinct()
    # URLs share a common prefix, so sorting is faster with their hash as the leading key.
    game_hash = F.xxhash64("game_url")
    # The array size is bounded by the role lookup, since each champion appears at most once.
    # Bans are shuffled as a single string before exploding, and both aggregates reuse that shuffle.
    game_bans = (
        mart_entries(
            repartition_by_game(games.select("game_url", "bans")), true_names, [BAN]
        )
        .join(champ_roles.withColumnRenamed("champion_name", "champion"), "champion")
        .groupBy("game_url", "champion", *role_columns)
        .agg(F.count("*").alias("times"))
        .groupBy(game_hash, "game_url")
        .agg(
            F.collect_list(F.struct("champion", *role_columns, "times")).alias(
                "game_bans"
            )
        )
        .select("game_url", "game_bans")
        .join(hint_no_broadcast(contexts), "game_url", "left")
    )
    own_bans = games.select(
        *TEAM_GAME_KEY, parse_champion_list(F.col("bans"), true_names).alias("own_bans")
    )
    # The row with a team's own bans has a null player name, so it sorts before the player rows.
    team_window = Window.partitionBy(*TEAM_GAME_KEY).orderBy(
        F.asc_nulls_first("player_name")
    )
    own_bans_array = F.coalesce("own_bans", F.array())
    own_ban_count = F.when(
        F.array_contains(own_bans_array, F.col("champion")),
        F.size(own_bans_array)
        - F.size(F.array_remove(own_bans_array, F.col("champion"))),
    ).otherwise(0)

    # Each task hashes its partition of the dimension, so player rows are not sorted or broadcast.
    positions = dimension.select("player_name", "position").hint("shuffle_hash")
    times_banned = F.col("times_banned")
    season_total = F.sum(times_banned).over(Window.partitionBy("player_name", "season"))
    return (
        player_games.select(*TEAM_GAME_KEY, "player_name")
        .transform(join_skewed, positions, ["player_name"])
        # A single shuffle covers deduplicating player rows and attaching the team and game bans.
        .unionByName(own_bans, allowMissingColumns=True)
        .transform(repartition_by_game)
        .withColumn(
            "is_repeat",
            F.lag("player_name").over(team_window).eqNullSafe(F.col("player_name")),
        )
        .withColumn("own_bans", F.first("own_bans").over(team_window))
        .where(F.col("player_name").isNotNull() & ~F.col("is_repeat"))
        .join(hint_no_broadcast(game_bans), "game_url")
        .select("*", F.inline("game_bans"))
        .where(F.col("position").isin(*map(F.col, role_columns)))
        .withColumn("times", F.col("times") - own_ban_count)
        .where(F.col("times") > 0)
        # One more shuffle covers both the aggregation and the season total window.
        .transform(by_key, ["player_name", "season"], num_partitions)
        .groupBy(
            "player_name",
            F.col("champion").alias("banned_champion"),
            "season",
            "region",
        )
        .agg(F.sum("times").alias("times_banned"))
        .withColumn("pct_of_bans", rate(times_banned, season_total))
    )
