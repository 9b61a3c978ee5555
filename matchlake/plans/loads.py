"""Load the raw tables into staging, and publish the staging views."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.lake import Lake
from matchlake.models import staging
from matchlake.models.relations import Relations
from matchlake.models.staging import STAGING_TABLES, StagingTable
from matchlake.operators.parallel import run_concurrently


def load(lake: Lake, table: StagingTable) -> DataFrame:
    """Overwrite a staging table from its raw table, log the row count, and read it back."""
    return Relations(lake).store(table.name)


def load_tournaments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cast, validate and deduplicate tournaments: one row per name, season and region."""
    return load(Lake(spark, data_dir, **options), staging.TOURNAMENTS)


def load_players(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cast, validate and deduplicate player summaries: one row per name, id, season and split."""
    return load(Lake(spark, data_dir, **options), staging.PLAYERS)


def load_teams(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cast, validate and deduplicate team summaries: one row per team, season and split."""
    return load(Lake(spark, data_dir, **options), staging.TEAMS)


def load_matches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cast, validate and deduplicate matches: one row per name, tournament and date."""
    return load(Lake(spark, data_dir, **options), staging.MATCHES)


def load_games(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cast, validate and deduplicate team-game rows: one per game and team."""
    return load(Lake(spark, data_dir, **options), staging.GAMES)


def load_player_games(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cast, validate and deduplicate player-game rows: one per game, number, player and team."""
    return load(Lake(spark, data_dir, **options), staging.PLAYER_GAMES)


def load_champ_roles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate and deduplicate the role lookup: one row per champion."""
    return load(Lake(spark, data_dir, **options), staging.CHAMP_ROLES)


def profile_column_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with the total row count and the non-null count."""
    non_null_counts = [F.count(name).alias(name) for name in df.columns]
    return (
        df.agg(F.count("*").alias("row_count"), *non_null_counts)
        .unpivot("row_count", df.columns, "column_name", "filled_count")
        .select("column_name", "row_count", "filled_count")
    )


def publish_staging_views(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load all staging tables, publish a view over each, and report column completeness."""
    lake = Lake(spark, data_dir, **options)

    def publish(table: StagingTable) -> DataFrame:
        load(lake, table)
        view = lake.publish_table(
            table.view_name, lake.table("staging", table.name), table.hidden
        )
        return profile_column_completeness(view).select(
            F.lit(table.view_name).alias("view_name"), "*"
        )

    reports = run_concurrently(
        spark, *(partial(publish, table) for table in STAGING_TABLES)
    )
    return reduce(DataFrame.unionByName, reports)
