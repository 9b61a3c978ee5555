"""Ingest matches from tournament match lists, and track failed fetches in ``failed_scrapes``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.domain import MISSING
from matchlake.functions.cells import best_of
from matchlake.functions.lists import print_list
from matchlake.functions.text import (
    build_game_url,
    to_string_or_default,
    build_summary_url,
)
from matchlake.ingest.tables import body_rows, cell, table_rows
from matchlake.lake import Lake
from matchlake.operators.parallel import run_concurrently
from matchlake.sources.markup import attribute, select_all, first, parse_html
from matchlake.sources.pages import latest_listing_pages, is_usable
from matchlake.sources.scratch import materialize, materialize_and_count

JOB_NAME = "scrape_matches"

_MATCH_LIST = first(
    "table.table_list", table_rows(classes=select_all("td", attribute("class")))
)
_GAME_MENU = select_all("li.game-menu-button a", attribute("href"))
# Cell indexes in a match list row; cell 0 contains the link.
_TEAM1, _SCORE, _TEAM2, _STAGE, _PATCH, _DATE = range(1, 7)


def extract_game_links(summaries: DataFrame, site_url: str) -> DataFrame:
    """Return one row per match summary page, with its game URLs in page order."""
    pages = summaries.select(F.col("url").alias("match_url"), "body")
    hrefs = F.filter("page", lambda href: href.contains("/page-game/"))
    return parse_html(pages, "body", _GAME_MENU).select(
        "match_url",
        F.transform(hrefs, lambda href: build_game_url(href, site_url)).alias("games"),
    )


def parse_match_lists(match_lists: DataFrame, site_url: str) -> DataFrame:
    """Parse match list pages into match rows with all raw columns through ``bo``."""
    pages = parse_html(match_lists.select("tournament", "body"), "body", _MATCH_LIST)
    team1_won, team2_won = (
        F.get("row.classes", index).contains("text_victory")
        for index in (_TEAM1, _TEAM2)
    )
    team1, team2 = cell(_TEAM1), cell(_TEAM2)
    return (
        body_rows(pages, F.col("page"), min_cells=_DATE + 1)
        .where(F.col("row.link").isNotNull())
        .select(
            F.col("row.link.text").alias("match_name"),
            "tournament",
            build_summary_url(
                to_string_or_default(F.col("row.link.href"), ""), site_url
            ).alias("match_url"),
            team1.alias("team1"),
            team2.alias("team2"),
            F.when(team1_won, team1)
            .when(team2_won, team2)
            .otherwise(MISSING)
            .alias("winner"),
            F.when(team1_won, team2)
            .when(team2_won, team1)
            .otherwise(MISSING)
            .alias("loser"),
            cell(_SCORE).alias("score"),
            cell(_STAGE).alias("match_type"),
            cell(_PATCH).alias("patch"),
            cell(_DATE).alias("match_date"),
            to_string_or_default(best_of(cell(_SCORE)), MISSING).alias("bo"),
        )
    )


def build_match_rows(
    fetches: DataFrame, tournaments: DataFrame, site_url: str
) -> DataFrame:
    """Build raw match rows for the given tournaments, with game URLs from the summary pages."""
    match_lists = latest_listing_pages(fetches, "match_list").join(
        tournaments, "tournament", "semi"
    )
    matches = materialize(parse_match_lists(match_lists, site_url))
    # Parsing is expensive, so filter out other tournaments' summaries first.
    match_urls = matches.select(F.col("match_url").alias("url"))
    summaries = latest_listing_pages(fetches, "match_summary").join(
        match_urls, "url", "semi"
    )
    return matches.join(
        extract_game_links(summaries, site_url), "match_url", "left"
    ).select(
        *matches.columns,
        print_list(F.col("games")).alias("game_urls"),
        F.lit("").alias("extras"),
    )


def get_distinct_tournaments(raw_tournaments: DataFrame) -> DataFrame:
    """Return the distinct tournament names."""
    return raw_tournaments.select(F.col("trname").alias("tournament")).distinct()


def get_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Return whether any match list fetch is ``usable`` for each requested tournament."""
    return (
        fetches.where(F.col("page_kind") == "match_list")
        .groupBy("tournament")
        .agg(F.bool_or(is_usable("body")).alias("usable"))
    )


def _build_failure_entries(lake: Lake, tournaments: DataFrame) -> DataFrame:
    return tournaments.select(
        F.lit(JOB_NAME).alias("job_name"),
        F.col("tournament").alias("identifier"),
        F.lit(lake.log.now()).alias("failed_at"),
        F.lit("false").alias("retried"),
    )


def scrape_matches(lake: Lake, write: Callable[[DataFrame], int]) -> None:
    """Write all known tournaments' matches, add failures to ``failed_scrapes`` and log the run."""
    with lake.log.run(JOB_NAME) as run:
        fetches = lake.read("listing_pages")
        tournaments = get_distinct_tournaments(lake.read("raw_tournaments"))
        failed_tournaments = (
            get_fetch_outcomes(fetches)
            .where(~F.col("usable"))
            .join(tournaments, "tournament")
        )
        run.records, failure_count = run_concurrently(
            lake.spark,
            lambda: write(
                build_match_rows(fetches, tournaments, lake.settings.site_url)
            ),
            lambda: lake.extendable("failed_scrapes").append(
                _build_failure_entries(lake, failed_tournaments)
            ),
        )
        if failure_count:
            run.warning = f"{failure_count} tournaments failed"


def add_matches(lake: Lake) -> None:
    """Append new rows from the saved match lists to ``raw_matches``."""
    scrape_matches(lake, partial(lake.take_in, "raw_matches"))


def match_game_links(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the absolute URLs of each match's games, numbered in summary page order."""
    lake = Lake(spark, data_dir, **options)
    summaries = latest_listing_pages(lake.read("listing_pages"), "match_summary")
    return (
        extract_game_links(summaries, lake.settings.site_url)
        .select("match_url", F.posexplode("games").alias("index", "game_url"))
        .select("match_url", (F.col("index") + 1).alias("link_no"), "game_url")
    )


def ingest_matches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Overwrite ``raw_matches`` from the saved pages, and record tournaments whose fetch failed."""
    lake = Lake(spark, data_dir, **options)
    table = lake.table("raw", "raw_matches")
    scrape_matches(lake, table.replace)
    return table.read()


def retry_failed_matches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Retry tournaments with pending failures, append their matches and mark the failures retried.

    ``failed_scrapes`` is written last and only missing matches are appended, so an interrupted run
    is safe to rerun. A tournament that fails again gets a new pending entry.
    """
    lake = Lake(spark, data_dir, **options)
    fetches = lake.read("listing_pages")
    failed_scrapes = lake.read("failed_scrapes", missing_ok=True)
    is_pending = (F.col("job_name") == JOB_NAME) & (F.col("retried") == "false")
    fetched_tournaments = (
        latest_listing_pages(fetches, "match_list").select("tournament").distinct()
    )
    attempts, attempt_count = materialize_and_count(
        failed_scrapes.where(is_pending)
        .groupBy(F.col("identifier").alias("tournament"))
        .agg(F.count("*").alias("open_entries"))
        .join(
            fetched_tournaments.withColumn("outcome", F.lit("recovered")),
            "tournament",
            "left",
        )
        .fillna({"outcome": "failed"})
    )
    if not attempt_count:
        return attempts.withColumn("matches_recovered", F.lit(0).cast("bigint"))

    with lake.log.run("retry_failed_matches") as run:
        recovered_matches = materialize(
            build_match_rows(fetches, attempts, lake.settings.site_url)
        )
        run.records = lake.add_missing("raw_matches", recovered_matches)
        updated_failures = failed_scrapes.withColumn(
            "retried", F.when(is_pending, "true").otherwise(F.col("retried"))
        )
        new_failures = _build_failure_entries(
            lake, attempts.where(F.col("outcome") == "failed")
        )
        lake.table("raw", "failed_scrapes").replace(
            updated_failures.unionByName(new_failures)
        )
    recovered_counts = recovered_matches.groupBy("tournament").agg(
        F.count("*").alias("matches_recovered")
    )
    return attempts.join(recovered_counts, "tournament", "left").fillna(
        {"matches_recovered": 0}
    )
