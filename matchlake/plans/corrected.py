"""Mart variants with a correction from ``Settings`` enabled, written alongside the standard marts.

They let a team compare corrected metrics with the existing ones before changing a default.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from matchlake.lake import Lake
from matchlake.models.relations import Relations


def _relations_with_corrections(lake: Lake, **corrections: bool) -> Relations:
    settings = replace(lake.settings, **corrections)
    return Relations(Lake(lake.spark, lake.data_dir, lake.warehouse_dir, settings))


def decided_match_results(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write match results, excluding drawn and unplayed matches."""
    lake = Lake(spark, data_dir, **options)
    df = _relations_with_corrections(lake, decided_matches_only=True).match_results
    return lake.store("marts", "decided_match_results", df)


def series_game_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write game statistics with match context for every game in a series."""
    lake = Lake(spark, data_dir, **options)
    df = _relations_with_corrections(lake, match_every_game=True).game_stats
    return lake.store("marts", "series_game_stats", df)


def team_split_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write team summaries, excluding season totals to avoid double counting."""
    lake = Lake(spark, data_dir, **options)
    df = _relations_with_corrections(lake, single_splits_only=True).team_season_stats
    return lake.store("marts", "team_split_stats", df)


def dim_player_latest_country(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Write the player dimension with the latest country, ordering seasons numerically."""
    lake = Lake(spark, data_dir, **options)
    df = _relations_with_corrections(lake, numeric_season_order=True).dim_player
    return lake.store("dims", "dim_player_latest_country", df)


def champion_meta_all_contexts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Write the champion meta with canonical names, including rates for unknown contexts."""
    lake = Lake(spark, data_dir, **options)
    df = _relations_with_corrections(
        lake, true_champion_names=True, merge_unknown_contexts=True
    ).champion_meta
    return lake.store("marts", "champion_meta_all_contexts", df)


def player_bans_against_true_names(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Write bans against each player, including champion names with a space or apostrophe."""
    lake = Lake(spark, data_dir, **options)
    df = _relations_with_corrections(lake, true_champion_names=True).player_bans_against
    return lake.store("marts", "player_bans_against_true_names", df)
