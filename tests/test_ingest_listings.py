import json

import pytest
from pyspark.errors import AnalysisException

from matchlake import Lake
from matchlake.ingest.listings import ingest_players, ingest_teams, ingest_tournaments
from tests.made_up_pages import LIST_CLASSES, link, table
from tests.support import make_fetch, rows


def test_tournaments_use_latest_usable_fetch_per_feed(spark, deliver, warehouse):
    entries = [
        {
            "trname": "Cup",
            "nbgames": 12,
            "avgtime": None,
            "season": "S1",
            "Region": "x",
            "tags": ["a'b"],
        },
        0,
        {},
    ]
    feed_fields = {"page_kind": "tournament_feed", "season": "S16"}
    data_dir = deliver(
        listing_pages=[
            make_fetch(
                "a", '[{"trname": "Same instant, smaller id"}]', minute=1, **feed_fields
            ),
            make_fetch("a", json.dumps(entries), minute=1, **feed_fields),
            make_fetch("a", '[{"trname": "Older"}]', minute=0, **feed_fields),
            make_fetch(
                "a", '[{"trname": "Refused"}]', minute=2, status=503, **feed_fields
            ),
            make_fetch("a", "", minute=3, **feed_fields),
            make_fetch("cut", '[{"trname": "Lost"}, {"trn', **feed_fields),
        ]
    )
    assert rows(ingest_tournaments(spark, data_dir, warehouse_dir=warehouse)) == [
        ("", "", "", "", "", "", "S16", ""),
        (
            "Cup",
            "",
            "12",
            "None",
            "",
            "",
            "S16",
            '{"Region":"x","tags":"[\\"a\'b\\"]"}',
        ),
    ]
    lake = Lake(spark, data_dir, warehouse)
    assert lake.read("raw_tournaments").count() == 2
    assert rows(lake.table("rejects", "pages_without_tournaments").read(), "url") == [
        ("cut",)
    ]
    assert rows(lake.log.read(), "status", "records_processed") == [("SUCCESS", "2")]


def test_ingest_error_is_logged_and_reraised(spark, tmp_path, warehouse):
    with pytest.raises(AnalysisException):
        ingest_players(spark, str(tmp_path), warehouse_dir=warehouse)
    log_df = Lake(spark, str(tmp_path), warehouse).log.read()
    assert rows(log_df, "job_name", "status") == [("scrape_players", "FAILED")]


def test_player_rows_require_link_and_all_cells(spark, deliver, warehouse):
    measures = [*map(str, range(23)), "-"]
    body = table("table_list legend", ["Key"], ["KDA"]) + table(
        LIST_CLASSES,
        ["Player"],
        [
            link("./player-stats/1/", "Ra'o & Co"),
            "<img><span>Isles</span> *",
            *measures,
            "surplus",
        ],
        [link("#", ""), " Mainland ", *measures],
        ["No link", "Isles", *measures],
        [link("#", "Short"), "Isles", *measures[1:]],
    )
    pages = [
        make_fetch(url, html, page_kind="player_list", season="S9")
        for url, html in (("a", body), ("b", "<p>"))
    ]
    data_dir = deliver(listing_pages=pages)
    assert rows(ingest_players(spark, data_dir, warehouse_dir=warehouse)) == [
        ("", "#", "Mainland", *measures, "S9", "", ""),
        ("Ra'o & Co", "./player-stats/1/", "Isles", *measures, "S9", "", ""),
    ]
    rejects = Lake(spark, data_dir, warehouse).table("rejects", "pages_without_players")
    assert rows(rejects.read(), "url") == [("b",)]


def test_team_cells_are_mapped_by_header(spark, deliver):
    body = table(
        LIST_CLASSES,
        ["Games", "Name", "ELD", "Games", "Season"],
        ["1", "Owls", "2", "3", "", "surplus"],
        ["4", "Foxes"],
        ["5", ""],
        ["Only one cell"],
    )
    data_dir = deliver(
        listing_pages=[
            make_fetch("a", body, page_kind="team_list", season="S16", split="ALL")
        ]
    )
    foxes_row, owls_row = rows(
        ingest_teams(spark, data_dir),
        "name",
        "games",
        "season",
        "split",
        "gpm",
        "extras",
    )
    assert foxes_row == ("Foxes", "4", "S16", "ALL", "", '{"extras":""}')
    assert owls_row[:5] == ("Owls", "3", "", "ALL", "")
    assert json.loads(json.loads(owls_row[5])["extras"]) == {"ELD": "2"}
