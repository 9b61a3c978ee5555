"""Streaming jobs over page fetches: parse incoming game pages and monitor crawl error rates."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.partitions import (
    game_block_partition,
    to_utc_date,
    year_partition,
)
from matchlake.ingest.game_pages import PLAYER_PARTS, TEAM_PARTS, player_rows, team_rows
from matchlake.lake import Lake
from matchlake.operators.merge import ChangedKeys, touched_labels
from matchlake.operators.parallel import run_concurrently
from matchlake.sources.markup import parse_html, struct_of
from matchlake.sources.pages import FETCH_ORDER, latest_game_pages, is_usable
from matchlake.sources.schemas import GAME_FIELDS
from matchlake.sources.scratch import materialize_and_count
from matchlake.sources.stored_table import IdempotencyKey, StoredTable
from matchlake.streaming.runner import StreamJob

_HOURLY_KEY = ["page_kind", "hour_start"]


def _newer_pages(batch: DataFrame, applied: StoredTable, by_block: Column) -> DataFrame:
    """Return the batch's latest usable fetch per URL, unless a newer one was already applied."""
    pages = latest_game_pages(batch).withColumnRenamed("url", "game_url")
    if not applied.exists():
        return pages
    partitions = touched_labels(batch.withColumnRenamed("url", "game_url"), by_block)
    existing = applied.read(partitions).select(
        "game_url", F.struct(*FETCH_ORDER).alias("applied")
    )
    superseded = (F.col("applied") > F.struct(*FETCH_ORDER)).eqNullSafe(True)
    return pages.join(existing, "game_url", "left").where(~superseded).drop("applied")


def _upsert_pages(lake: Lake, batch: DataFrame, stamp: IdempotencyKey) -> int:
    """Replace each game's team and player rows from its newer page, even if it yields no rows."""
    applied = lake.table("live", "game_fetches")
    by_block = game_block_partition(F.col("game_url"))
    page_schema = struct_of(**TEAM_PARTS, **PLAYER_PARTS)
    pages, page_count = materialize_and_count(
        parse_html(_newer_pages(batch, applied, by_block), "html", page_schema)
    )
    changed_games = ChangedKeys(pages, ["game_url"], by_block)
    teams = team_rows(pages)
    players = player_rows(pages)

    def replace_and_log(table_name: str, df: DataFrame) -> None:
        with lake.log.run(f"{stamp.writer}.{table_name}") as run:
            changed_games.replace_in(lake.table("live", table_name), df)
            run.records = df.count()

    failed = batch.where(~is_usable("html")).select(
        "fetch_id", "url", F.lit("failed_fetch")
    )
    nonempty_fetch_ids = (
        teams.select("fetch_id").union(players.select("fetch_id")).distinct()
    )
    empty_pages = pages.select("fetch_id", "game_url", F.lit("no_rows"))
    empty_pages = empty_pages.join(nonempty_fetch_ids, "fetch_id", "anti")
    rejects = failed.union(empty_pages).toDF("fetch_id", "url", "reason")
    run_concurrently(
        lake.spark,
        partial(replace_and_log, "team_rows", teams),
        partial(replace_and_log, "player_rows", players),
        partial(
            lake.table("rejects", "streamed_game_pages").append, rejects, stamp=stamp
        ),
        # A replayed batch reapplies its pages whether or not they are already recorded here.
        partial(
            changed_games.replace_in, applied, pages.select("game_url", *FETCH_ORDER)
        ),
    )
    return page_count


def stream_game_page_ingest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert team and player rows from each game's latest usable fetch; return the team rows."""
    lake = Lake(spark, data_dir, **options)
    job = StreamJob(lake, "stream_game_page_ingest")
    job.run(job.read("game_pages"), partial(_upsert_pages, lake))
    value_fields = [name for name in GAME_FIELDS if name != "game_url"]
    teams = lake.table("live", "team_rows").read()
    return teams.select("game_url", "side_no", "fetch_id", *value_fields)


def hourly_fetches(game_fetches: DataFrame, listing_fetches: DataFrame) -> DataFrame:
    """Count fetches, failures and timeouts per page kind and UTC hour (batch or streaming)."""
    common_columns = ["fetched_at", "http_status"]
    games = game_fetches.select(
        F.lit("game").alias("page_kind"),
        *common_columns,
        is_usable("html").alias("usable"),
    )
    listings = listing_fetches.select(
        "page_kind", *common_columns, is_usable("body").alias("usable")
    )
    return (
        games.union(listings)
        .groupBy("page_kind", F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~F.col("usable")).alias("failures"),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        )
        .select(
            "page_kind",
            F.col("window.start").alias("hour_start"),
            "fetches",
            "failures",
            "timeouts",
        )
        .withColumn("failure_rate", F.col("failures") / F.col("fetches"))
    )


def stream_fetch_error_windows(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Maintain hourly fetch counts, timeouts and failure rates per page kind.

    There is no watermark, so late rows are always counted. The state still stays small: three
    counters per page kind and hour.
    """
    lake = Lake(spark, data_dir, **options)
    job = StreamJob(lake, "stream_fetch_error_windows")
    table = lake.table("live", "hourly_fetches")
    by_year = year_partition(to_utc_date(F.col("hour_start")))

    def upsert_windows(batch: DataFrame, _: IdempotencyKey) -> int:
        windows, window_count = materialize_and_count(batch)
        ChangedKeys(windows, _HOURLY_KEY, by_year).replace_in(table, windows)
        return window_count

    counts = hourly_fetches(job.read("game_pages"), job.read("listing_pages"))
    job.run_small_aggregate(counts, upsert_windows)
    return table.read()
