"""Test the crawler against a fake site backed by a dictionary."""

import pytest

from matchlake import Lake, Settings
from matchlake.ingest.crawler import (
    crawl_recorded_site,
    fetch_site_pages,
    pending_site_requests,
)
from matchlake.ingest.games import ingest_games
from matchlake.ingest.matches import ingest_matches
from matchlake.sources.site import fetch_pages, http_transport
from tests import made_up_pages as pages
from tests.support import (
    SITE,
    make_fetch,
    game_url,
    match,
    match_url,
    rows,
    team_row,
    tournament,
)

NO_DELAY_SETTINGS = Settings(fetch_pause_seconds=0, fetch_tasks=2)


def test_only_transient_failures_are_retried(spark):
    requested_urls = []

    def transport(url, form, timeout):
        requested_urls.append(url)
        if url == "silent" or (url == "flaky" and requested_urls.count(url) == 1):
            raise TimeoutError
        return {"gone": (404, None), "busy": (503, None)}.get(url, (200, form))

    requests = spark.createDataFrame(
        [(url, "a=1") for url in ("busy", "flaky", "gone", "silent")], ["url", "form"]
    )
    assert rows(
        fetch_pages(requests, NO_DELAY_SETTINGS, transport),
        "url",
        "http_status",
        "text",
        "attempts",
    ) == [
        ("busy", 503, None, 3),
        ("flaky", 200, "a=1", 2),
        ("gone", 404, None, 1),
        ("silent", None, None, 3),
    ]


def test_http_transport_decodes_text_and_raises_oserror_on_invalid_url():
    assert http_transport("data:text/html;charset=latin-1,caf%E9", None, 1)[1] == "café"
    with pytest.raises(OSError):
        http_transport("not a url", None, 1)


def test_crawls_and_ingests_tournament_games_end_to_end(spark, deliver, warehouse):
    off_site = pages.match_cells(
        2, href="https://elsewhere.example/game/stats/2/page-summary/"
    )
    site = {
        f"{SITE}/players/list/": pages.filter_menu_body(["S15"], ["Spring"]),
        f"{SITE}/tournament/list/": pages.season_menu_body(["S15"]),
        f"{SITE}/tournament/feed/?season=S15": "[]",
        f"{SITE}/tournament/tournament-matchlist/A/B%20Cup/": pages.table(
            "table_list", [], pages.match_cells(1), off_site
        ),
        match_url(1): pages.summary_body(1),
        game_url(1): pages.simple_game_page(),
    }

    def transport(url, form, timeout):
        assert form == (url.partition("?")[2] or None)
        return (200, site[url]) if url in site else (404, None)

    data_dir = deliver(raw_tournaments=[tournament("A/B Cup", "S15")])
    options = {"warehouse_dir": warehouse, "settings": NO_DELAY_SETTINGS}
    first_crawl = rows(
        fetch_site_pages(spark, data_dir, transport, **options), "url", "usable"
    )
    assert {url for url, usable in first_crawl if usable} == set(site)
    assert all(url.startswith(SITE) for url, _ in first_crawl)

    ingest_matches(spark, data_dir, **options)
    second_crawl = fetch_site_pages(spark, data_dir, transport, **options).where(
        "usable"
    )
    assert rows(second_crawl, "page_kind") == [("filter_menu",), ("season_menu",)]
    assert rows(ingest_games(spark, data_dir, **options), "team") == [
        ("Foxes",),
        ("Owls",),
    ]
    fetch_ids = rows(Lake(spark, data_dir, warehouse).read("listing_pages"), "fetch_id")
    assert len(fetch_ids) == len(set(fetch_ids))


def test_pending_requests_are_deduplicated_and_skip_successfully_fetched_pages(
    spark, deliver
):
    saved_pages = [
        make_fetch(
            "menu", pages.season_menu_body(["S15", "S16"]), page_kind="season_menu"
        ),
        make_fetch("moved", "[]", page_kind="tournament_feed", season="S15"),
        make_fetch(
            f"{SITE}/tournament/tournament-matchlist/Cup/", "x", page_kind="team_list"
        ),
        pages.match_list("Cup", *map(pages.match_cells, (1, 5, 5))),
        pages.match_list("Unknown", pages.match_cells(6)),
        pages.match_summary(1, 2, 3, 4),
    ]
    data_dir = deliver(
        raw_tournaments=[
            tournament(name) for name in ("Cup", "É *~/+", "É *~/+", "", None)
        ],
        raw_matches=[match(4, 7)],
        raw_games=[team_row(1, None)],
        listing_pages=saved_pages,
        game_pages=[
            make_fetch(game_url(2), "x"),
            make_fetch(game_url(3), "x", status=503),
        ],
    )
    match_list_url = f"{SITE}/tournament/tournament-matchlist/%C3%89%20%2A~/%2B/"
    assert rows(pending_site_requests(spark, data_dir)) == [
        *(("game", game_url(game), None, None, None, None) for game in (3, 4, 7)),
        ("match_list", match_list_url, None, None, None, "É *~/+"),
        ("match_summary", match_url(5), None, None, None, None),
        (
            "tournament_feed",
            f"{SITE}/tournament/feed/?season=S16",
            "S16",
            None,
            None,
            None,
        ),
    ]


def test_recorded_responses_follow_live_retry_and_timeout_rules(
    spark, deliver, warehouse
):
    attempts_by_game = {
        1: [(503, 5), (200, 5), (404, 5)],
        2: [(200, 60_001), (200, 60_000)],
        3: [(404, 5), (200, 5)],
        4: [(None, 5), (500, 5), (503, 5), (200, 5)],
    }
    responses = [
        {
            "response_id": 10 * attempt + game,
            "url": game_url(game),
            "elapsed_ms": elapsed_ms,
            "http_status": status,
            "body": f"attempt {attempt}",
        }
        for game, attempts in attempts_by_game.items()
        for attempt, (status, elapsed_ms) in enumerate(attempts, 1)
    ]
    data_dir = deliver(
        raw_matches=[match(*attempts_by_game, 5)], site_responses=responses[::-1]
    )
    crawl_recorded_site(spark, data_dir, warehouse_dir=warehouse)
    saved_pages = Lake(spark, data_dir, warehouse).read("game_pages")
    assert [row[1:] for row in rows(saved_pages, "url", "http_status", "html")] == [
        (200, "attempt 2"),
        (200, "attempt 2"),
        (404, "attempt 1"),
        (503, "attempt 3"),
        (None, None),
    ]
