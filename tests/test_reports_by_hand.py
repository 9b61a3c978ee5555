"""Test data quality reports on deliberately dirty synthetic rows against hand-computed results."""

import json
from datetime import datetime, timezone

from matchlake.quality.audits import (
    incomplete_games,
    match_score_audit,
    season_stats_reconciliation,
)
from matchlake.quality.health import job_run_health
from matchlake.quality.raw_tables import (
    extras_field_census,
    load_row_accounting,
    unreadable_cell_report,
)
from tests.support import make_fetch, game_url, line, match, rows, team_row, tournament
from tests.test_streaming import log_row


def test_extras_census_profiles_unknown_fields(spark, deliver):
    extras = [
        '{"a": "\\u00e9😀", "n": 1}',
        '{"a": "é😀", "A": ""}',
        '{"a": "cut',
        "[]",
        "",
        None,
    ]
    data_dir = deliver(
        raw_games=[{"extras": text} for text in extras],
        raw_teams=[
            {"extras": json.dumps({"extras": inner})}
            for inner in ('{"Elo": "900"}', "")
        ],
    )
    assert rows(extras_field_census(spark, data_dir)) == [
        ("raw_games", "A", 1, 1, 0),
        ("raw_games", "a", 2, 1, 2),
        ("raw_games", "n", 1, 0, None),
        ("raw_teams", "Elo", 1, 1, 3),
    ]


def test_reports_account_for_all_raw_rows_and_cells(spark, deliver):
    kills = ["1", "1", "1\n", "+1", "1.0", "-", None]
    games = [team_row(1, "Owls", kills=text) for text in kills]
    data_dir = deliver(
        raw_games=[*games, *[team_row(2, "", kills="None")] * 2, team_row(2, "Owls")]
    )
    row_counts = rows(load_row_accounting(spark, data_dir).where("raw_rows > 0"))
    assert row_counts == [("raw_games", 10, 2, 1, 5, 2)]
    unreadable_df = unreadable_cell_report(spark, data_dir).where(
        "unreadable_cells > 0"
    )
    assert rows(unreadable_df) == [("raw_games", "kills", 5, 3, 2, "+1")]


def test_incomplete_games_flags_unexpected_row_counts(spark, deliver):
    row_counts = {1: (2, 10), 2: (0, 10), 3: (2, 0), 4: (3, 10), 5: (2, 9)}
    team_rows = [
        team_row(game, f"T{n}")
        for game, (count, _) in row_counts.items()
        for n in range(count)
    ]
    player_rows = [
        line(game, f"P{n}")
        for game, (_, count) in row_counts.items()
        for n in range(count)
    ]
    pages = [
        make_fetch(game_url(2), "x"),
        make_fetch(game_url(3), ""),
        make_fetch(game_url(4), "x", status=500),
    ]
    data_dir = deliver(
        raw_games=team_rows * 2, raw_player_games=player_rows, game_pages=pages
    )
    assert rows(incomplete_games(spark, data_dir)) == [
        (game_url(2), 0, 10, "no_teams", True),
        (game_url(3), 2, 0, "no_players", False),
        (game_url(4), 3, 10, "wrong_count", False),
        (game_url(5), 2, 9, "wrong_count", False),
    ]


def test_score_audit_validates_scores_against_winners_and_game_lists(spark, deliver):
    teams = {"team1": "Owls", "team2": "Foxes"}
    matches = [
        match(1, 2, 2, score="0 - 2 - 7", winner="Foxes", **teams),
        match(3, score="2 -", winner="Foxes", **teams),
        match(4, score="1 - x", winner="None", game_urls="[]", **teams),
        match(5, score=None, winner=None, game_urls="['cut", **teams),
    ]
    assert [
        row[3:] for row in rows(match_score_audit(spark, deliver(raw_matches=matches)))
    ] == [
        (0, 2, 2, True, True),
        (2, 0, 1, False, False),
        (0, 0, 0, True, True),
        (0, 0, None, False, False),
    ]


def test_reconciles_season_summaries_with_loaded_games(spark, deliver):
    summaries = [("Ana", "Spring", "1"), ("Ana", "ALL", "1")]
    summaries += [("Bo", None, "2"), ("Cy", "Spring", "-")]
    data_dir = deliver(
        raw_tournaments=[tournament()],
        raw_matches=[match(1)],
        raw_games=[team_row(1, "Owls"), team_row(1, "Foxes", "LOSS")],
        raw_player_games=[line(1, name) for name in ("Ana", "Bo", "Di")],
        raw_players=[
            dict(zip(("name", "split", "games"), row), season="S16")
            for row in summaries
        ],
    )
    assert rows(season_stats_reconciliation(spark, data_dir).drop("season")) == [
        ("Ana", 1, 1, "equal"),
        ("Bo", 2, 1, "differs"),
        ("Cy", 0, 0, "site_only"),
        ("Di", 0, 1, "loaded_only"),
    ]


def test_job_health_summarizes_runs_and_failed_scrapes(spark, deliver):
    successful_run = log_row("a", 1, "SUCCESS") | {"records_processed": "7"}
    runs = [
        successful_run,
        successful_run,
        log_row("a", 2, "SUCCESS"),
        log_row("a", 2, "FAILED"),
    ]
    runs += [log_row("a", 0, "PARTIAL_FAILURE") | {"records_processed": "100"}]
    runs += [log_row("never", 0, "FAILED") | {"run_timestamp": "2026-13-01T00:00:00"}]
    entries = [("b", "x", "false"), ("b", "x", "false"), ("b", "y", "true")]
    failed_scrapes = [
        dict(zip(("job_name", "identifier", "retried"), entry)) for entry in entries
    ]
    last_run_at = datetime(2026, 1, 1, 0, 2, tzinfo=timezone.utc)
    assert rows(
        job_run_health(spark, deliver(job_runs=runs, failed_scrapes=failed_scrapes))
    ) == [
        ("a", 2, 1, 1, last_run_at, "FAILED", last_run_at, 7, 0),
        ("b", 0, 0, 0, None, None, None, 0, 1),
    ]
