from pathlib import Path

from matchlake import Lake
from matchlake.ingest.matches import (
    ingest_matches,
    match_game_links,
    retry_failed_matches,
)
from tests.made_up_pages import match_cells, match_list, match_summary
from tests.support import game_url, match_url, rows, tournament


def make_ledger_entry(identifier, retried="false", job_name="scrape_matches"):
    return {
        "job_name": job_name,
        "identifier": identifier,
        "failed_at": "2026-01-01T00:00:00",
        "retried": retried,
    }


def test_game_links_preserve_menu_order(spark, deliver):
    links_df = match_game_links(spark, deliver(listing_pages=[match_summary(5, 4, 5)]))
    assert rows(links_df) == [
        (match_url(5), position, game_url(game_id))
        for position, game_id in enumerate((5, 4, 5), 1)
    ]


def test_ingests_matches_for_known_tournaments_and_records_failures(
    spark, deliver, warehouse
):
    match_rows = [
        match_cells(1, href=" ../game/stats/1/page-game/ "),
        match_cells(3, "0 - 3", victor=2, href=match_url(3)),
        match_cells(6, "-", victor=None, href="../game/stats/6/page-preview/"),
        match_cells(7)[:6],
        ["No link", *match_cells(8)[1:]],
    ]
    pages = [
        match_list("Cup", *match_rows),
        match_summary(1, 2),
        match_list("Unknown", match_cells(9)),
    ]
    pages += [
        match_list("Down", status=503),
        match_list("Unknown and down", status=503),
    ]
    data_dir = deliver(
        raw_tournaments=[
            tournament(name) for name in ("Cup", "Cup", "Down", "Not fetched")
        ],
        listing_pages=pages,
    )

    matches_df = ingest_matches(spark, data_dir, warehouse_dir=warehouse)
    assert rows(matches_df, "match_url", "winner", "loser", "bo", "game_urls") == [
        (match_url(1), "Owls", "Foxes", "3", str([game_url(1), game_url(2)])),
        (match_url(3), "Foxes", "Owls", "5", "[]"),
        (match_url(6), "None", "None", "None", "[]"),
    ]
    lake = Lake(spark, data_dir, warehouse)
    assert rows(lake.read("failed_scrapes"), "identifier", "retried") == [
        ("Down", "false")
    ]
    assert rows(lake.log.read(), "status", "records_processed", "error") == [
        ("PARTIAL_FAILURE", "3", "1 tournaments failed")
    ]


def test_interrupted_retry_resumes_without_duplicates(
    spark, deliver, warehouse, stopped_at
):
    ledger = [
        make_ledger_entry("Cup"),
        make_ledger_entry("Cup"),
        make_ledger_entry("Down"),
        make_ledger_entry("Empty"),
        make_ledger_entry("Old", "true"),
    ]
    data_dir = deliver(
        failed_scrapes=[*ledger, make_ledger_entry("Cup", job_name="scrape_games")],
        listing_pages=[
            match_list("Cup", match_cells(1), match_cells(2)),
            match_list("Empty"),
        ],
    )
    with stopped_at("failed_scrapes"):
        retry_failed_matches(spark, data_dir, warehouse_dir=warehouse)
    assert rows(retry_failed_matches(spark, data_dir, warehouse_dir=warehouse)) == [
        ("Cup", 2, "recovered", 2),
        ("Down", 1, "failed", 0),
        ("Empty", 1, "recovered", 0),
    ]
    lake = Lake(spark, data_dir, warehouse)
    assert rows(lake.read("raw_matches"), "match_name") == [("Match 1",), ("Match 2",)]
    updated_ledger = rows(
        lake.read("failed_scrapes"), "retried", "job_name", "identifier"
    )
    assert updated_ledger[:2] == [
        ("false", "scrape_games", "Cup"),
        ("false", "scrape_matches", "Down"),
    ]
    assert [row[0] for row in updated_ledger[2:]] == ["true"] * len(ledger)


def test_retry_without_pending_failures_writes_nothing(spark, deliver, warehouse):
    data_dir = deliver(
        failed_scrapes=[make_ledger_entry("Cup", "true")],
        listing_pages=[match_list("Cup", match_cells(1))],
    )
    assert rows(retry_failed_matches(spark, data_dir, warehouse_dir=warehouse)) == []
    assert not Path(warehouse).exists()


def test_retry_fails_when_url_was_refetched_for_another_tournament(
    spark, deliver, warehouse
):
    earlier_fetch = match_list("Cup", match_cells(1))
    later_fetch = match_list("Renamed", match_cells(1)) | {"url": earlier_fetch["url"]}
    data_dir = deliver(
        failed_scrapes=[make_ledger_entry("Cup")],
        listing_pages=[earlier_fetch, later_fetch],
    )
    assert rows(retry_failed_matches(spark, data_dir, warehouse_dir=warehouse)) == [
        ("Cup", 1, "failed", 0)
    ]
    ledger_df = Lake(spark, data_dir, warehouse).read("failed_scrapes")
    assert rows(ledger_df, "identifier", "retried") == [
        ("Cup", "false"),
        ("Cup", "true"),
    ]
