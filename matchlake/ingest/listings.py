"""Rebuild the raw tournament, player and team tables from the site's listing pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.fields import (
    json_objects,
    known_fields,
    map_of_last,
    overflow,
    text_fields,
)
from matchlake.functions.lists import find_first
from matchlake.functions.text import to_string_or_default, words
from matchlake.ingest.tables import body_rows, cell, table_rows
from matchlake.lake import Lake
from matchlake.operators.parallel import run_concurrently
from matchlake.sources.markup import (
    TEXT,
    Extractor,
    attribute,
    select_all,
    first,
    parse_html,
    struct_of,
)
from matchlake.sources.pages import latest_listing_pages
from matchlake.sources.schemas import PLAYER_MEASURES, TEAM_HEADERS, TOURNAMENT_FIELDS
from matchlake.sources.scratch import materialize

# CSS classes of the HTML table that contains a player or team list.
_LIST_CLASSES = ["table_list", "playerslist", "tablesaw", "trhover"]
_PAGE_COLUMNS = ["fetch_id", "url", "season", "split"]


def tournament_feeds(fetches: DataFrame) -> DataFrame:
    """Parse the latest feeds into ``content``, which is null if the body is not a JSON array."""
    feeds = latest_listing_pages(fetches, "tournament_feed")
    return feeds.select(*_PAGE_COLUMNS, json_objects(F.col("body")).alias("content"))


def tournament_rows(feeds: DataFrame) -> DataFrame:
    """Build raw tournament rows. The feed's season overrides any season in an entry."""
    fields = F.col("fields")
    return feeds.select(
        "season", F.explode(F.transform("content", text_fields)).alias("fields")
    ).select(
        *known_fields(fields, [name for name in TOURNAMENT_FIELDS if name != "season"]),
        to_string_or_default(F.col("season"), "").alias("season"),
        overflow(fields, TOURNAMENT_FIELDS).alias("extras"),
    )


def _parse_list_pages(
    fetches: DataFrame, page_kind: str, **extractors: Extractor
) -> DataFrame:
    pages = latest_listing_pages(fetches, page_kind).select(*_PAGE_COLUMNS, "body")
    table_extractor = select_all(
        ".".join(["table", *_LIST_CLASSES]),
        struct_of(classes=attribute("class"), **extractors),
    )
    list_table = find_first(
        F.col("page"), lambda table: words(table["classes"]) == F.lit(_LIST_CLASSES)
    )
    return parse_html(pages, "body", table_extractor).select(
        *_PAGE_COLUMNS, list_table.alias("content")
    )


def player_lists(fetches: DataFrame) -> DataFrame:
    """Parse the latest player lists into ``content``, which is null if the table is missing."""
    row_extractor = table_rows(spans=select_all("td", first("span", TEXT)))
    return _parse_list_pages(fetches, "player_list", rows=row_extractor)


def player_rows(lists: DataFrame) -> DataFrame:
    """Build raw player rows, mapping cells by position: name link, country, then the measures."""
    return (
        body_rows(lists, F.col("content.rows"), min_cells=2 + len(PLAYER_MEASURES))
        .where(F.col("row.link").isNotNull())
        .select(
            F.col("row.link.text").alias("name"),
            to_string_or_default(F.col("row.link.href"), "").alias("link"),
            F.coalesce(F.get("row.spans", 1), cell(1)).alias("country"),
            *(
                cell(index).alias(name)
                for index, name in enumerate(PLAYER_MEASURES, start=2)
            ),
            to_string_or_default(F.col("season"), "").alias("season"),
            to_string_or_default(F.col("split"), "").alias("split"),
            F.lit("").alias("extras"),
        )
    )


def team_lists(fetches: DataFrame) -> DataFrame:
    """Parse the latest team lists into ``content``, which is null if the table is missing."""
    return _parse_list_pages(
        fetches, "team_list", headers=select_all("th", TEXT), rows=table_rows()
    )


def team_rows(lists: DataFrame) -> DataFrame:
    """Build raw team rows, mapping cells by header to tolerate schema drift.

    Cells under unknown headers go to ``extras``, which this table stores as double-encoded JSON.
    """
    num_columns = F.least(F.size("content.headers"), F.size("row.cells"))
    cells_by_header = map_of_last(
        F.slice("content.headers", 1, num_columns), F.slice("row.cells", 1, num_columns)
    )
    fields = F.col("fields")
    values = {name: fields[header] for name, header in TEAM_HEADERS.items()}
    values["season"] = F.coalesce(values["season"], "season")
    extras = overflow(fields, list(TEAM_HEADERS.values()))
    return (
        body_rows(lists, F.col("content.rows"), min_cells=2)
        .select("season", "split", cells_by_header.alias("fields"))
        .where(values["name"] != "")
        .select(
            *(
                to_string_or_default(value, "").alias(name)
                for name, value in values.items()
            ),
            to_string_or_default(F.col("split"), "").alias("split"),
            F.to_json(F.struct(extras.alias("extras"))).alias("extras"),
        )
    )


def _replace_from_listings(
    lake: Lake,
    entity: str,
    parse_pages: Callable[[DataFrame], DataFrame],
    to_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite ``raw_<entity>``, quarantine pages without content, and log the run."""
    table = lake.table("raw", f"raw_{entity}")
    with lake.log.run(f"scrape_{entity}") as run:
        pages = materialize(parse_pages(lake.read("listing_pages")))
        run.records, _ = run_concurrently(
            lake.spark,
            lambda: table.replace(to_rows(pages)),
            lambda: lake.set_aside(
                f"pages_without_{entity}", _filter_empty_pages(pages)
            ),
        )
    return table.read()


def _filter_empty_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("content").isNull()).drop("content")


def add_tournaments(lake: Lake) -> None:
    """Append new rows from the saved feeds to ``raw_tournaments``, and log the run."""
    with lake.log.run("scrape_tournaments") as run:
        feeds = materialize(tournament_feeds(lake.read("listing_pages")))
        run.records, _ = run_concurrently(
            lake.spark,
            lambda: lake.take_in("raw_tournaments", tournament_rows(feeds)),
            lambda: lake.set_aside(
                "pages_without_tournaments", _filter_empty_pages(feeds)
            ),
        )


def replace_players(lake: Lake) -> DataFrame:
    return _replace_from_listings(lake, "players", player_lists, player_rows)


def replace_teams(lake: Lake) -> DataFrame:
    return _replace_from_listings(lake, "teams", team_lists, team_rows)


def ingest_tournaments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Overwrite ``raw_tournaments`` from the saved season feeds, preserving unknown fields."""
    lake = Lake(spark, data_dir, **options)
    return _replace_from_listings(
        lake, "tournaments", tournament_feeds, tournament_rows
    )


def ingest_players(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Overwrite the raw player summaries from the saved player lists."""
    return replace_players(Lake(spark, data_dir, **options))


def ingest_teams(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Overwrite the raw team summaries from the saved team lists, preserving unknown columns."""
    return replace_teams(Lake(spark, data_dir, **options))
