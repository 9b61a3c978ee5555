"""Join games to their match, tournament, season and region.

The marts use ``game_listings``, which keeps every matching row and so can duplicate a game. The
fact tables use ``single_game_context``, which deduplicates to one row per game.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.cells import null_if_missing
from matchlake.functions.lists import parse_list, split_list
from matchlake.functions.text import to_string_or_default
from matchlake.operators.dedup import nulls_last, min_row_per_key
from matchlake.operators.joins import join_skewed, hint_no_broadcast
from matchlake.operators.shuffles import estimate_shuffle_partitions

LISTING_COLUMNS = ["game_url", "tournament", "patch", "match_date", "season", "region"]


def game_listings(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Explode each match's game URLs and left join every tournament with a matching name."""
    match_games = matches.withColumn(
        "game_url", F.explode(split_list(F.col("game_urls")))
    )
    editions = tournaments.select(
        F.col("tournament_name").alias("tournament"), "season", "region"
    )
    return (
        # Empty lists explode to an empty URL, which matches no game and would skew the joins.
        match_games.where(F.col("game_url") != "")
        .join(editions, "tournament", "left")
        .select(*LISTING_COLUMNS)
    )


def enrich_player_games(player_games: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join player rows to their game's listings: one row per listing, or nulls if unlisted."""
    player_rows = player_games.drop("extras")
    # Freshly deduplicated rows are already partitioned by game, so they are not shuffled again.
    if num_partitions := estimate_shuffle_partitions(player_rows):
        player_rows = player_rows.repartition(num_partitions, "game_url")
    return player_rows.join(hint_no_broadcast(listings), "game_url", "left")


def single_game_context(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return exactly one row of match and tournament context per listed game.

    Uses the earliest match that lists the game. If several tournaments share a name, one whose
    date range covers the match date is preferred.
    """
    match_games = (
        matches.select(
            "*",
            F.posexplode_outer(parse_list(F.col("game_urls"))).alias(
                "index", "game_url"
            ),
        )
        .where(F.col("game_url") != "")
        .select(
            "game_url",
            (F.col("index") + 1).alias("game_number"),
            "match_name",
            "tournament",
            null_if_missing(F.col("patch")).alias("patch"),
            "match_date",
        )
    )
    games = min_row_per_key(
        match_games, ["game_url"], nulls_last("match_date", "tournament", "match_name")
    )

    # Resolve the edition once per match date, so the join fans out dates rather than games.
    date_key = to_string_or_default(F.col("match_date"), "undated")
    in_date_range = F.col("match_date").between(F.col("first_game"), F.col("last_game"))
    candidates = (
        matches.select("tournament", "match_date")
        .distinct()
        .join(
            tournaments.withColumnRenamed("tournament_name", "tournament"), "tournament"
        )
        .select(
            "tournament",
            date_key.alias("day"),
            in_date_range.alias("covers"),
            "season",
            "region",
        )
    )
    priority_order = [
        ~F.col("covers").eqNullSafe(True),
        *nulls_last("season", "region"),
    ]
    editions = min_row_per_key(candidates, ["tournament", "day"], priority_order)
    return (
        games.withColumn("day", date_key)
        .transform(join_skewed, editions, ["tournament", "day"], "left")
        .select(*games.columns, "season", "region")
    )
