"""Apply source-site corrections to already loaded games, which incremental ingestion skips."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.domain import SIDES, TEAM_SIZE
from matchlake.functions.partitions import game_block_partition
from matchlake.ingest.games import (
    PLAYER_TARGET,
    TEAM_TARGET,
    IngestTarget,
    parse_game_pages,
)
from matchlake.lake import Lake
from matchlake.models.staging import GAMES, PLAYER_GAMES, StagingTable
from matchlake.operators.joins import join_skewed
from matchlake.operators.merge import ChangedKeys
from matchlake.operators.parallel import run_concurrently
from matchlake.sources.pages import is_usable
from matchlake.sources.schemas import SCHEMAS
from matchlake.sources.scratch import materialize, materialize_and_count
from matchlake.sources.stored_table import no_rows

# Maps each row kind to its ingest target (parsing) and staging table (loading).
_ROW_KINDS = {"team": (TEAM_TARGET, GAMES), "player": (PLAYER_TARGET, PLAYER_GAMES)}
_CHANGE_COLUMNS = [
    f"{kind}_rows_{change}" for kind in _ROW_KINDS for change in ("added", "removed")
]


def _extract_page_rows(pages: DataFrame, target: IngestTarget) -> DataFrame:
    return materialize(target.to_rows(pages).select(*SCHEMAS[target.table_name].names))


def _diff_game_rows(kind: str, parsed_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Count each game's parsed rows and the rows added or removed relative to the loaded data."""
    combined_df = parsed_df.withColumn("side", F.lit(1)).unionByName(
        loaded_df.withColumn("side", F.lit(-1))
    )
    return (
        combined_df.groupBy(*loaded_df.columns)
        .agg(F.sum("side").alias("side"))
        .groupBy("game_url")
        .agg(
            F.count_if(F.col("side") >= 0).alias(f"{kind}_rows"),
            F.count_if(F.col("side") > 0).alias(f"{kind}_rows_added"),
            F.count_if(F.col("side") < 0).alias(f"{kind}_rows_removed"),
        )
    )


def _classify_outcomes(pages: DataFrame, diffs: list[DataFrame]) -> DataFrame:
    games = pages.select("game_url", "fetch_id")
    games = reduce(
        lambda left, right: left.join(right, "game_url", "left"), diffs, games
    )
    is_complete = (F.col("team_rows") == len(SIDES)) & (
        F.col("player_rows") == len(SIDES) * TEAM_SIZE
    )
    outcome = (
        F.when(~is_complete, "page_incomplete")
        .when(F.greatest(*_CHANGE_COLUMNS) == 0, "unchanged")
        .otherwise("replaced")
    )
    counts = (
        F.when(is_complete, F.col(name)).otherwise(0).alias(name)
        for name in _CHANGE_COLUMNS
    )
    return games.fillna(0).select(
        "game_url", "fetch_id", outcome.alias("outcome"), *counts
    )


def _replace_games(
    lake: Lake, table_name: str, changed_games: ChangedKeys, parsed_df: DataFrame
) -> None:
    table = lake.extendable(table_name)
    table.divide(changed_games.partition)
    updates_df = parsed_df.join(changed_games.keys, "game_url", "semi")
    empty_df = no_rows(lake.spark, table.read().schema)
    changed_games.replace_in(
        table, empty_df.unionByName(updates_df, allowMissingColumns=True)
    )


def repair_loaded_games(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Replace loaded games whose current page is complete and differs from the loaded data.

    Returns one row per loaded game that has a page, with the outcome and the number of rows added
    and removed. Both sides go through the staging load before comparison. Repairs are written to
    the raw tables so that they survive later loads. These tables are partitioned by game block, and
    only affected partitions are rewritten. If a run stops between the team and player writes, the
    game still differs from its page, so the next run completes the repair.
    """
    lake = Lake(spark, data_dir, **options)
    with lake.log.run("repair_loaded_games") as run:
        fetches = lake.read("game_pages")
        usable_urls = fetches.where(is_usable("html")).select(
            F.col("url").alias("game_url")
        )
        usable_urls = materialize(usable_urls.distinct())

        def read_loaded_rows(table: StagingTable) -> DataFrame:
            raw_df = lake.read(table.raw_name, missing_ok=True)
            matched_df = join_skewed(raw_df, usable_urls, ["game_url"], "semi")
            return materialize(table.load(matched_df).drop("extras"))

        targets, tables = zip(*_ROW_KINDS.values())
        loaded_dfs = run_concurrently(
            spark, *(partial(read_loaded_rows, table) for table in tables)
        )
        games = reduce(
            DataFrame.union, (df.select("game_url") for df in loaded_dfs)
        ).distinct()
        pages = materialize(
            parse_game_pages(fetches, *materialize_and_count(games), targets)
        )
        parsed_dfs = run_concurrently(
            spark, *(partial(_extract_page_rows, pages, target) for target in targets)
        )

        diffs = [
            _diff_game_rows(kind, table.load(parsed_df).drop("extras"), loaded_df)
            for kind, table, parsed_df, loaded_df in zip(
                _ROW_KINDS, tables, parsed_dfs, loaded_dfs
            )
        ]
        report = lake.store(
            "reports", "repaired_games", _classify_outcomes(pages, diffs)
        )
        replaced_df = report.where(F.col("outcome") == "replaced")
        changed_games = ChangedKeys(
            replaced_df, ["game_url"], game_block_partition(F.col("game_url"))
        )
        run.records = replaced_df.count()
        if run.records:
            for table, parsed_df in zip(tables, parsed_dfs):
                _replace_games(lake, table.raw_name, changed_games, parsed_df)
    return report
