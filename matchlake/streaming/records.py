"""Streaming jobs over scraper records: match upserts, live champion totals and player results.

Corrections can arrive at any time, so the state of these jobs never expires. It is kept in
partitioned tables, where each batch reads only the affected partitions, rather than in Spark's
state store, which would grow without bound on the executors.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.cells import null_if_missing
from matchlake.functions.fields import as_string
from matchlake.functions.partitions import day_partition
from matchlake.ingest.records import RECORD_ORDER, records_of
from matchlake.lake import Lake
from matchlake.models.drafts import primary_roles
from matchlake.models.facts import TEAM_GAME_KEY
from matchlake.models.relations import Relations
from matchlake.operators.dedup import latest_per_key
from matchlake.operators.merge import ChangedKeys, touched_labels
from matchlake.operators.parallel import run_concurrently
from matchlake.plans.updates import MATCH_FEED, PLAYER_FEED
from matchlake.sources.scratch import materialize
from matchlake.sources.stored_table import (
    IdempotencyKey,
    rebalance_by_partition,
    no_rows,
)
from matchlake.streaming.runner import StreamJob

_TOTAL_COLUMNS = ["games", "kills", "deaths", "assists"]
# Maximum delay between a game record and a player record from the same scrape.
_SCRAPE_WINDOW_SECONDS = 2 * 60 * 60


def stream_match_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert streamed previews, results and corrections into the staging matches table."""
    lake = Lake(spark, data_dir, **options)
    job = StreamJob(lake, "stream_match_upsert")
    if job.progress.exists() and not MATCH_FEED.is_fed(lake):
        # A reload dropped the previously merged records, and the checkpoint is already past them.
        MATCH_FEED.apply_all(lake)
    table, records = run_concurrently(
        spark, partial(MATCH_FEED.table, lake), partial(job.read, "scraped_records")
    )
    quarantine = lake.table("rejects", "streamed_match_records")

    def merge_batch(batch: DataFrame, stamp: IdempotencyKey) -> int:
        parsed = MATCH_FEED.shape(batch)
        return run_concurrently(
            spark,
            parsed.count,
            partial(MATCH_FEED.merge, table, parsed),
            partial(quarantine.append, MATCH_FEED.rejects(parsed), stamp=stamp),
        )[0]

    job.run(records, merge_batch)
    return table.read().select(*MATCH_FEED.target.columns, "record_id").drop("extras")


def _champion_deltas(player_stats: DataFrame, sign: int) -> DataFrame:
    """Return each row's delta to its champion's totals; a sign of -1 retracts the row."""
    valid = player_stats.where(
        null_if_missing(F.col("champion")).isNotNull()
    ).withColumn("games", F.lit(1))
    return valid.select(
        "champion",
        *(
            (F.coalesce(name, F.lit(0)).cast("bigint") * sign).alias(name)
            for name in _TOTAL_COLUMNS
        ),
    )


def _update_totals(
    lake: Lake, roles: DataFrame, batch: DataFrame, stamp: IdempotencyKey
) -> int:
    """Retract superseded player stats from the totals, add the latest ones, then upsert them."""
    stats = lake.table("live", "player_lines")
    totals = lake.table("live", "champion_totals")
    key = PLAYER_FEED.target.key
    parsed = PLAYER_FEED.shape(batch)
    changes = PLAYER_FEED.changes(parsed).select(
        *key, *RECORD_ORDER, "champion", *_TOTAL_COLUMNS[1:]
    )

    changed_keys = ChangedKeys(changes, key, PLAYER_FEED.partition())
    existing = (
        changed_keys.rows_in(stats)
        if stats.exists()
        else no_rows(lake.spark, changes.schema)
    )
    latest = latest_per_key(existing.unionByName(changes), key, RECORD_ORDER)
    deltas = _champion_deltas(latest, 1).union(_champion_deltas(existing, -1))
    if totals.exists():
        deltas = deltas.union(totals.read().select(*deltas.columns))
    updated = (
        deltas.groupBy("champion")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        .where(F.col("games") > 0)
        .join(roles, "champion", "left")
        .select("champion", "primary_role", *_TOTAL_COLUMNS)
    )
    quarantine = lake.table("rejects", "streamed_player_records")
    champion_count, _ = run_concurrently(
        lake.spark,
        partial(totals.replace, updated, stamp=stamp),
        partial(quarantine.append, PLAYER_FEED.rejects(parsed), stamp=stamp),
    )
    # The totals depend on the old stats, so they are written first. Their idempotency key prevents
    # double counting on replay.
    changed_keys.replace_in(stats, latest)
    return champion_count


def stream_champion_totals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain running totals per champion; a corrected record replaces its earlier version."""
    lake = Lake(spark, data_dir, **options)
    job = StreamJob(lake, "stream_champion_totals")
    roles = materialize(primary_roles(Relations(lake).champ_roles))
    job.run(job.read("scraped_records"), partial(_update_totals, lake, roles))
    return lake.table("live", "champion_totals").read()


def pairable_records(records: DataFrame) -> DataFrame:
    """Select the join and output fields of game and player records with a game URL and team."""
    field_names = [*TEAM_GAME_KEY, "player_name", "champion", "result"]
    # Filter by exploding a zero- or one-element array to avoid parsing the payload twice.
    valid_fields = F.filter(
        F.array("fields"),
        lambda fields: (as_string(fields["game_url"]) != "")
        & (as_string(fields["team"]) != ""),
    )
    return (
        records_of(records, "game", "player_game")
        .withColumn("fields", F.explode(valid_fields))
        .select(
            *RECORD_ORDER,
            "record_kind",
            *(as_string(F.col("fields")[name]).alias(name) for name in field_names),
        )
    )


def join_player_and_game_records(
    player_side: DataFrame, game_side: DataFrame
) -> DataFrame:
    """Join player records in ``player_side`` to same-scrape game records in ``game_side``.

    The join key includes a time bucket, so a repeatedly scraped team is only compared with records
    close in time.
    """
    time_bucket = F.floor(F.unix_seconds("scraped_at") / _SCRAPE_WINDOW_SECONDS)
    players = player_side.where(F.col("record_kind") == "player_game").select(
        F.col("record_id").alias("player_record_id"),
        *TEAM_GAME_KEY,
        "player_name",
        "champion",
        "scraped_at",
        time_bucket.alias("slot"),
    )
    games = game_side.where(F.col("record_kind") == "game").select(
        F.col("record_id").alias("game_record_id"),
        *TEAM_GAME_KEY,
        "result",
        F.col("scraped_at").alias("opened_at"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    delay = F.unix_micros("scraped_at") - F.unix_micros("opened_at")
    return (
        players.join(games, [*TEAM_GAME_KEY, "slot"])
        .where(delay.between(0, _SCRAPE_WINDOW_SECONDS * 1_000_000))
        .select(
            "player_record_id",
            "game_record_id",
            *TEAM_GAME_KEY,
            "player_name",
            "champion",
            "result",
        )
    )


def _append_joined_records(lake: Lake, batch: DataFrame, stamp: IdempotencyKey) -> int:
    """Append this batch's new join results, then store its records to join with later batches."""
    history = lake.table("live", "pairable_records")
    results = lake.table("live", "player_results")
    incoming = materialize(pairable_records(batch).distinct())
    existing = no_rows(lake.spark, incoming.schema)
    if history.exists():
        bounds = [
            F.unix_seconds("scraped_at") + sign * _SCRAPE_WINDOW_SECONDS
            for sign in (-1, 1)
        ]
        bounds_df = incoming.select(F.explode(F.array(*bounds)).alias("seconds"))
        existing = history.read(
            touched_labels(bounds_df, day_partition(F.timestamp_seconds("seconds")))
        )
        incoming = incoming.join(existing, "record_id", "anti")
    joined = join_player_and_game_records(
        incoming, incoming.unionByName(existing)
    ).union(join_player_and_game_records(existing, incoming))
    row_count = results.append(joined, stamp=stamp)
    by_day = day_partition(F.col("scraped_at"))
    history.append(rebalance_by_partition(incoming, by_day), by_day, stamp)
    return row_count


def stream_player_results(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join each player record to its team's game record from the same scrape."""
    lake = Lake(spark, data_dir, **options)
    job = StreamJob(lake, "stream_player_results")
    job.run(job.read("scraped_records"), partial(_append_joined_records, lake))
    return lake.table("live", "player_results").read()
