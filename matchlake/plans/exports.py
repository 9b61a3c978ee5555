"""File exports for consumers outside the warehouse."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.partitions import season_label
from matchlake.functions.text import clock_text, file_safe, without_punctuation
from matchlake.lake import Lake
from matchlake.models.relations import Relations
from matchlake.operators.dedup import top_n_per_key
from matchlake.operators.joins import hint_no_broadcast
from matchlake.operators.parallel import run_concurrently
from matchlake.operators.shuffles import by_key, estimate_shuffle_partitions
from matchlake.sources.scratch import materialize
from matchlake.sources.stored_table import FileFormat

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
# Nulls are written as empty fields and empty strings as "". Spark's reader distinguishes them only
# if nullValue is a sentinel that never occurs in the data.
CSV = FileFormat(
    "csv",
    _CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
    _CSV_DIALECT | {"multiLine": True, "nullValue": uuid.uuid4().hex},
)
JSON = FileFormat("json", {"ignoreNullFields": False})

_TOP_CHAMPION_COUNT = 3


def tournament_catalog(tournaments: DataFrame) -> DataFrame:
    """Return tournaments with a filename-safe label, unpunctuated name and formatted duration."""
    name = F.col("tournament_name")
    return tournaments.select(
        name,
        "season",
        "region",
        file_safe(name).alias("file_label"),
        without_punctuation(name).alias("plain_name"),
        clock_text(F.col("game_duration")).alias("duration_text"),
    )


def export_tournament_catalog(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Export the tournament catalog as CSV partitioned by season, and read it back."""
    lake = Lake(spark, data_dir, **options)
    export = lake.table("exports", "tournament_catalog", CSV)
    with lake.log.run("export_tournament_catalog") as run:
        catalog = tournament_catalog(Relations(lake).tournaments)
        run.records = export.replace(catalog, season_label(F.col("season")))
    return export.read()


def _top_champions(
    df: DataFrame, key: str, champion_col: str, count_col: str, alias: str
) -> DataFrame:
    """Return an array of the top three champions per key, ranked by the sum of ``count_col``."""
    totals = df.groupBy(key, F.col(champion_col).alias("champion")).agg(
        F.sum(count_col).alias("times")
    )
    ranked = top_n_per_key(
        totals, [key], [F.desc("times"), "champion"], _TOP_CHAMPION_COUNT
    )
    sorted_champions = F.sort_array(F.collect_list(F.struct("place", "champion")))
    return ranked.groupBy(key).agg(sorted_champions["champion"].alias(alias))


def build_scouting_reports(
    rosters: DataFrame,
    dim_player: DataFrame,
    pools: DataFrame,
    bans_against: DataFrame,
    tendencies: DataFrame,
) -> DataFrame:
    """Build one row per team with its most frequent bans and a nested array of rostered players."""
    team_bans = tendencies.where(F.col("times_banned") > 0)
    top_champions = _top_champions(
        pools, "player_name", "champion", "games_played", "top_champions"
    )
    top_bans_against = _top_champions(
        bans_against,
        "player_name",
        "banned_champion",
        "times_banned",
        "top_bans_against",
    )
    team_top_bans = _top_champions(
        team_bans, "team", "champion", "times_banned", "team_top_bans"
    )

    array_cols = [
        F.coalesce(name, F.array()).alias(name)
        for name in ("top_champions", "top_bans_against")
    ]
    player_struct = F.struct(
        "player_name", "games_played", "position", "country", *array_cols
    )
    return (
        rosters.join(dim_player, "player_name", "left")
        .join(top_champions, "player_name", "left")
        .join(top_bans_against, "player_name", "left")
        .groupBy("team")
        .agg(F.sort_array(F.collect_list(player_struct)).alias("players"))
        .join(team_top_bans, "team", "left")
        .select(
            "team",
            F.coalesce("team_top_bans", F.array()).alias("team_top_bans"),
            "players",
        )
    )


def _listed_drafts(games: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each team's result, picks and bans for the games in ``listings``."""
    drafts = games.select("game_url", "team", "result", "picks", "bans")
    repartitioned = by_key(drafts, ["game_url"], estimate_shuffle_partitions(games))
    return repartitioned.join(
        hint_no_broadcast(listings.select("game_url")), "game_url", "semi"
    )


def team_scouting_reports(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export a JSON scouting report per team, and return one row per rostered player."""
    lake = Lake(spark, data_dir, **options)
    settings = lake.settings
    relations = Relations(lake)
    export = lake.table("exports", "team_scouting_reports", JSON)
    with lake.log.run("team_scouting_reports") as run:
        # The report covers only these seasons. Materialize the inputs shared by several sections.
        in_scope = F.col("season").isin(
            settings.current_season, *settings.recent_seasons
        )
        relations.game_listings = materialize(relations.game_listings.where(in_scope))
        relations.games, relations.player_games_enriched = run_concurrently(
            spark,
            lambda: materialize(
                _listed_drafts(relations.games, relations.game_listings)
            ),
            lambda: materialize(relations.player_games_enriched.where(in_scope)),
        )
        relations.player_champion_pools = materialize(
            relations.player_champion_pools.select(
                "player_name", "champion", "games_played"
            )
        )
        relations.dim_player = materialize(relations.dim_player)
        relations.player_game_versions = relations.player_games_enriched
        tendencies = relations.team_draft_tendencies
        # Bans against a player are reported for the current season only.
        is_current = F.col("season") == settings.current_season
        relations.player_game_versions = relations.player_games_enriched.where(
            is_current
        )
        run.records = export.replace(
            build_scouting_reports(
                relations.current_rosters,
                relations.dim_player,
                relations.player_champion_pools,
                relations.player_bans_against.where(is_current),
                tendencies,
            )
        )
    return export.read().select("team", F.inline("players"), "team_top_bans")
