"""Incrementally ingest games that are referenced by matches but missing from the raw tables."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.lists import is_malformed_list, parse_list
from matchlake.ingest.game_pages import PLAYER_PARTS, TEAM_PARTS, player_rows, team_rows
from matchlake.lake import Lake
from matchlake.operators.joins import hint_no_broadcast
from matchlake.operators.parallel import run_concurrently
from matchlake.operators.sequences import numbered
from matchlake.sources.markup import Extractor, parse_html, struct_of
from matchlake.sources.pages import latest_game_pages
from matchlake.sources.schemas import SCHEMAS
from matchlake.sources.scratch import materialize, materialize_and_count

logger = logging.getLogger(__name__)

# Maximum number of pending games to broadcast, each as an 8-byte URL hash.
_MAX_BROADCAST_GAMES = 2_000_000
# Each parsing task writes one file per chunk. Above this many chunks, rebalance by chunk first.
_MAX_FILES_PER_TASK = 8


@dataclass(frozen=True)
class IngestTarget:
    """A raw table populated from game pages."""

    table_name: str
    job_name: str
    page_parts: Mapping[str, Extractor]
    to_rows: Callable[[DataFrame], DataFrame]

    def pages_for(self, pages: DataFrame) -> DataFrame:
        """Filter pending pages to the games missing from this table."""
        return pages.where(F.array_contains("lacking", self.table_name))

    def raw_rows(self, parsed_pages: DataFrame) -> DataFrame:
        return self.to_rows(self.pages_for(parsed_pages)).select(
            *SCHEMAS[self.table_name].names
        )


TEAM_TARGET = IngestTarget("raw_games", "scrape_games", TEAM_PARTS, team_rows)
PLAYER_TARGET = IngestTarget(
    "raw_player_games", "scrape_player_games", PLAYER_PARTS, player_rows
)


def pending_games(raw_matches: DataFrame, loaded_games: DataFrame) -> DataFrame:
    """Return URLs from well-formed game lists that are not yet loaded, with occurrence counts."""
    return (
        raw_matches.select(F.explode(parse_list(F.col("game_urls"))).alias("game_url"))
        .where(F.col("game_url") != "")
        .groupBy("game_url")
        .agg(F.count("*").alias("times_listed"))
        .join(
            hint_no_broadcast(loaded_games.select("game_url").distinct()),
            "game_url",
            "anti",
        )
    )


def parse_game_pages(
    fetches: DataFrame,
    games: DataFrame,
    game_count: int,
    targets: Sequence[IngestTarget],
) -> DataFrame:
    """Inner join games to their latest pages, adding ``fetch_id`` and the parsed ``page``."""
    if game_count <= _MAX_BROADCAST_GAMES:
        # A typical run needs few saved pages, so prefilter them to avoid shuffling unneeded HTML.
        url_hashes = F.broadcast(games.select(F.xxhash64("game_url").alias("url_hash")))
        fetches = fetches.join(
            url_hashes, F.xxhash64("url") == F.col("url_hash"), "semi"
        )
    pages = latest_game_pages(fetches).select(
        F.col("url").alias("game_url"), "fetch_id", "html"
    )
    extractors = {
        name: extractor
        for target in targets
        for name, extractor in target.page_parts.items()
    }
    return parse_html(
        pages.join(hint_no_broadcast(games), "game_url"),
        "html",
        struct_of(**extractors),
    )


def _find_missing_games(lake: Lake, targets: Sequence[IngestTarget]) -> DataFrame:
    """Return one row per pending game, with ``lacking`` listing the tables it is missing from."""
    matches = lake.read("raw_matches")
    pending_dfs = [
        pending_games(matches, lake.read(name, missing_ok=True)).withColumn(
            "table", F.lit(name)
        )
        for name in (target.table_name for target in targets)
    ]
    grouped_games = reduce(DataFrame.union, pending_dfs).groupBy("game_url")
    return grouped_games.agg(F.collect_set("table").alias("lacking"))


def append_pending(
    lake: Lake, targets: Sequence[IngestTarget]
) -> list[tuple[DataFrame, int]]:
    """Append pending games in chunks, and return the new rows and row count for each table.

    Pages are parsed once, and only the extracted fields are materialized. Each game belongs to one
    chunk, and each chunk is appended to a table atomically. Pending games are derived from each
    table's own contents, so an interrupted run can be resumed by rerunning it, even if it stopped
    between writing a chunk's team rows and player rows.
    """
    fetches = lake.read("game_pages")
    tables = [lake.extendable(target.table_name) for target in targets]
    start_versions, row_counts = [table.version() for table in tables], [0] * len(
        targets
    )

    games, game_count = materialize_and_count(_find_missing_games(lake, targets))
    num_chunks = math.ceil(game_count / lake.settings.games_per_chunk)
    games = games.withColumn(
        "chunk", F.pmod(F.xxhash64("game_url"), F.lit(max(num_chunks, 1)))
    )
    pages = parse_game_pages(fetches, games, game_count, targets)
    if num_chunks > _MAX_FILES_PER_TASK:
        pages = pages.hint("rebalance", "chunk")
    pages = materialize(pages, partition_by="chunk")
    for chunk in range(num_chunks):
        append_tasks = (
            partial(table.append, target.raw_rows(pages.where(F.col("chunk") == chunk)))
            for target, table in zip(targets, tables)
        )
        row_counts = [
            sum(pair)
            for pair in zip(row_counts, run_concurrently(lake.spark, *append_tasks))
        ]
        logger.info(
            "chunk %d of %d is stored; rows so far: %s",
            chunk + 1,
            num_chunks,
            row_counts,
        )

    appended_dfs = [
        table.read_since(version).select(*SCHEMAS[target.table_name].names)
        for target, table, version in zip(targets, tables, start_versions)
    ]
    for target, new_rows in zip(targets, appended_dfs):
        attempted_pages = target.pages_for(pages).select("game_url", "fetch_id")
        pages_without_rows = attempted_pages.join(
            new_rows.select("game_url").distinct(), "game_url", "anti"
        )
        lake.set_aside(f"pages_without_{target.table_name}", pages_without_rows)
    return list(zip(appended_dfs, row_counts))


def ingest_pending(lake: Lake, targets: Sequence[IngestTarget]) -> list[DataFrame]:
    """Append pending games, log one run per table, and return each table's new rows."""
    with ExitStack() as stack:
        runs = [
            stack.enter_context(lake.log.run(target.job_name)) for target in targets
        ]
        results = append_pending(lake, targets)
        for run, (_, row_count) in zip(runs, results):
            run.records = row_count
    return [new_rows for new_rows, _ in results]


def pending_game_urls(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return games referenced by matches but not yet loaded, assigned to fixed-size chunks."""
    lake = Lake(spark, data_dir, **options)
    matches = lake.read("raw_matches")
    malformed_matches = matches.where(is_malformed_list(F.col("game_urls")))
    pending_urls = pending_games(matches, lake.read("raw_games", missing_ok=True))
    numbered_urls, _ = run_concurrently(
        spark,
        lambda: numbered(pending_urls, [], ["game_url"]),
        lambda: lake.set_aside("malformed_game_lists", malformed_matches),
    )
    chunk_no = F.ceil(F.col("position") / lake.settings.games_per_work_lot)
    return numbered_urls.select("game_url", "times_listed", chunk_no.alias("chunk_no"))


def ingest_games(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append results, objectives and drafts of games not yet loaded, and return the new rows."""
    return ingest_pending(Lake(spark, data_dir, **options), [TEAM_TARGET])[0]


def ingest_player_games(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append player rows for games that have none yet, and return the new rows."""
    return ingest_pending(Lake(spark, data_dir, **options), [PLAYER_TARGET])[0]
