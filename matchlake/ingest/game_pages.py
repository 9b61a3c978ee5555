"""Parse game pages into one row per team and one row per player."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.domain import LOSS, MISSING, SIDES, WIN
from matchlake.functions.cells import kda_counts, lenient_int
from matchlake.functions.lists import find_first, find_last, print_list
from matchlake.functions.text import (
    format_boolean,
    linked_player_id,
    to_string_or_default,
    words,
)
from matchlake.lake import Lake
from matchlake.sources.markup import (
    TEXT,
    attribute,
    select_all,
    first,
    parse_html,
    struct_of,
)
from matchlake.sources.pages import latest_game_pages

_ALT = attribute("alt")
_HEADER = struct_of(text=TEXT, team=first("a", TEXT))
_SIDE_ROW = struct_of(
    style=attribute("style"),
    label=first("div.col-2", TEXT),
    boxes=select_all("span.score-box", struct_of(icon=first("img", _ALT), text=TEXT)),
    dragons=select_all("img.champion_icon_XS", _ALT),
    champions=select_all("div.col-10 img.champion_icon_medium", _ALT),
)
_SIDE_BLOCK = struct_of(
    blue_header=first("div.blue-line-header", _HEADER),
    red_header=first("div.red-line-header", _HEADER),
    firsts=select_all("img.champion_icon_light", _ALT),
    rows=select_all("div.row", _SIDE_ROW),
)
_LINK = struct_of(href=attribute("href"), title=attribute("title"), text=TEXT)
_PLAYER_ROW = struct_of(
    cells=select_all("td", TEXT), links=first("td", select_all("a", _LINK))
)

# Extractors required by ``team_rows`` and ``player_rows``, as keyword arguments for ``struct_of``.
TEAM_PARTS = {"sides": select_all("div.row.rowbreak >div.col-12.col-sm-6", _SIDE_BLOCK)}
PLAYER_PARTS = {
    "blue_team": first("div.blue-line-header a", TEXT),
    "red_team": first("div.red-line-header a", TEXT),
    "active_entry": first("li.game-menu-button-active a", TEXT),
    "player_tables": select_all(
        "table.playersInfosLine", select_all("tr", _PLAYER_ROW)
    ),
}

# Maps each count column to the keyword in the alt text of its score box icon.
_COUNT_ICONS = {
    "kills": "Kills",
    "towers": "Towers",
    "dragons": "Dragons",
    "barons": "Nashor",
}
_MIN_PLAYER_CELLS = 4


def _filter_complete_sides() -> Column:
    """Return the side blocks in ``page`` that have both a team link header and a stats row."""

    def add_header_and_stats(block: Column) -> Column:
        header = F.coalesce(block["blue_header"], block["red_header"])
        stats = find_first(
            block["rows"], lambda row: row["style"].contains("min-height")
        )
        return block.withField("header", header).withField("stats", stats)

    return F.filter(
        F.transform("page.sides", add_header_and_stats),
        lambda side: side["header"]["team"].isNotNull() & side["stats"].isNotNull(),
    )


def _team_columns() -> list[Column]:
    """Build the raw team columns from the ``side`` struct."""

    def extract_score(icon: str) -> Column:
        box = find_last(
            F.col("side.stats.boxes"), lambda box: box["icon"].contains(icon)
        )
        return F.try_element_at(words(box["text"]), F.lit(-1))

    def extract_count(icon: str) -> Column:
        return F.regexp_substr(extract_score(icon), F.lit(r"\A[0-9]+\z"))

    def has_first_objective(objective: str) -> Column:
        return format_boolean(
            F.exists("side.firsts", lambda alt: alt.contains(objective))
        )

    def serialize_names(alt_texts: Column) -> Column:
        return print_list(F.filter(alt_texts, lambda alt: alt != ""))

    def extract_draft(label: str) -> Column:
        return serialize_names(
            find_last(F.col("side.rows"), lambda row: row["label"] == label)[
                "champions"
            ]
        )

    return [
        F.col("side.header.team"),
        F.when(F.col("side.header.text").contains(WIN), WIN)
        .otherwise(LOSS)
        .alias("result"),
        *(
            to_string_or_default(extract_count(icon), MISSING).alias(name)
            for name, icon in _COUNT_ICONS.items()
        ),
        to_string_or_default(extract_score("Gold"), MISSING).alias("gold"),
        has_first_objective("Blood").alias("first_blood"),
        has_first_objective("Tower").alias("first_tower"),
        serialize_names(F.col("side.stats.dragons")).alias("dragon_types"),
        extract_draft("Bans").alias("bans"),
        extract_draft("Picks").alias("picks"),
        F.lit("").alias("extras"),
    ]


def team_rows(pages: DataFrame) -> DataFrame:
    """Return one raw team row per complete side block in parsed pages, numbered by ``side_no``.

    All input columns except ``page`` are passed through.
    """
    passthrough_cols = pages.drop("page").columns
    sides = pages.select(
        *passthrough_cols, F.posexplode(_filter_complete_sides()).alias("index", "side")
    )
    return sides.select(
        *passthrough_cols, (F.col("index") + 1).alias("side_no"), *_team_columns()
    )


def _player_columns() -> list[Column]:
    """Build ``player_id`` and the raw player columns from ``line`` and ``kda``."""

    def find_link(path: str) -> Column:
        return find_first(F.col("line.links"), lambda link: link["href"].contains(path))

    champion_link = find_link("champion-stats")
    player_link = find_link("player-stats")
    champion = F.replace(
        to_string_or_default(champion_link["title"], ""), F.lit(" stats")
    )
    creep_score = F.get(words(F.try_element_at("line.cells", F.lit(-1))), 0)
    return [
        linked_player_id(player_link["href"]).alias("player_id"),
        to_string_or_default(player_link["text"], MISSING).alias("player_name"),
        F.when(champion_link.isNull(), MISSING).otherwise(champion).alias("champion"),
        F.get("kda", 0).alias("kills"),
        F.get("kda", 1).alias("deaths"),
        F.get("kda", 2).alias("assists"),
        to_string_or_default(lenient_int(creep_score, "bigint"), "0").alias("cs"),
        F.lit("").alias("extras"),
    ]


def player_rows(pages: DataFrame) -> DataFrame:
    """Extract raw player-game rows, with ``player_id``, from each parsed page's two player tables.

    All input columns except ``page`` are passed through.
    """
    side_tables = [
        F.struct(
            to_string_or_default(F.col(f"page.{side}_team"), "").alias("team"),
            F.lit(side).alias("team_side"),
            F.get("page.player_tables", index).alias("lines"),
        )
        for index, side in enumerate(SIDES)
    ]
    raw_game_number = F.regexp_extract(
        "page.active_entry", r"(?U)\AGame\s*([0-9]+)\z", 1
    )
    game_number = to_string_or_default(
        lenient_int(raw_game_number, "bigint"), "1"
    ).alias("game_number")
    kda = kda_counts(F.try_element_at("line.cells", F.lit(-2)))
    passthrough_cols = pages.drop("page").columns
    return (
        pages.where(F.size("page.player_tables") >= len(SIDES))
        .select(*passthrough_cols, game_number, F.inline(F.array(*side_tables)))
        .withColumn("line", F.explode("lines"))
        .where(F.size("line.cells") >= _MIN_PLAYER_CELLS)
        .withColumn("kda", kda)
        .select(
            *passthrough_cols, "game_number", "team", "team_side", *_player_columns()
        )
    )


def game_page_player_ids(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count games per player id and name from game pages, since the game tables omit the ids."""
    pages = latest_game_pages(Lake(spark, data_dir, **options).read("game_pages"))
    return (
        player_rows(
            parse_html(pages.select("url", "html"), "html", struct_of(**PLAYER_PARTS))
        )
        .where(F.col("player_id").isNotNull())
        .groupBy("player_id", "player_name")
        .agg(F.count_distinct("url").alias("games"))
    )
