"""Test streaming jobs with late and duplicate rows, and recovery from mid-batch failures."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchlake import Lake, Settings
from matchlake.plans.loads import load_matches
from matchlake.streaming.alerts import stream_run_failure_alerts
from matchlake.streaming.pages import (
    stream_fetch_error_windows,
    stream_game_page_ingest,
)
from matchlake.streaming.records import (
    stream_champion_totals,
    stream_match_upsert,
    stream_player_results,
)
from tests.made_up_pages import simple_game_page
from tests.support import (
    arrow_table,
    assert_close,
    run_reference_sql,
    make_fetch,
    game_url,
    line,
    match,
    make_record,
    role,
    rows,
    team_row,
)


def log_row(job_name: str, minute: int, status: str) -> dict:
    run_timestamp = (datetime(2026, 1, 1) + timedelta(minutes=minute)).isoformat()
    return {
        "job_name": job_name,
        "run_timestamp": run_timestamp,
        "status": status,
        "records_processed": "",
        "error": "",
    }


def shuffled_input() -> dict[str, list[dict]]:
    """Generate out-of-order input with few keys and many versions per key.

    The records span a week boundary and include some malformed payloads.
    """
    rng = random.Random(8)
    records = []
    for record_id in range(240):
        game = rng.randrange(4)
        team = rng.choice(["Owls", "Owls", "Foxes", "", None])
        payloads = {
            "game": team_row(game, team, rng.choice(["WIN", "LOSS", 1])),
            "player_game": line(
                game,
                rng.choice("AB"),
                team,
                rng.choice(["Ka", "Zu", None]),
                kills=record_id,
            ),
            "match": match(
                game,
                score=str(record_id),
                match_date=rng.choice(["2025-01-01", "2026-03-01", None]),
            ),
        }
        kind = rng.choice(list(payloads))
        payload = payloads[kind] if record_id % 20 else '{"cut'
        records += [
            make_record(record_id, kind, payload, rng.randrange(-4, 4) * 60)
        ] * rng.choice([1, 1, 2])
    fetches = [
        make_fetch(
            "a",
            rng.choice(["x", "x", "", None]),
            rng.randrange(300),
            rng.choice([200, 200, 503, None]),
            page_kind=kind,
        )
        for kind in rng.choices(["team_list", "role_list"], k=90)
    ]
    statuses = ["FAILED", "FAILED", "SUCCESS", "PARTIAL_FAILURE"]
    runs = [
        log_row(rng.choice("aab"), rng.randrange(60), rng.choice(statuses))
        for _ in range(120)
    ]
    runs.append({**runs[0], "run_timestamp": "2026-02-30T00:00:00", "status": "FAILED"})
    return {
        "scraped_records": rng.sample(records, len(records)),
        "game_pages": fetches[:40],
        "listing_pages": fetches[40:],
        "job_runs": runs,
        "raw_matches": [match(0), match(9)],
        "raw_champ_roles": [role("Ka", "MID")],
    }


@pytest.mark.parametrize(
    ("job", "last_table_of_a_batch"),
    [
        (stream_match_upsert, "streamed_match_records"),
        (stream_champion_totals, "player_lines"),
        (stream_player_results, "pairable_records"),
        (stream_fetch_error_windows, "hourly_fetches"),
        (stream_run_failure_alerts, "run_failure_alerts"),
    ],
)
def test_resumed_stream_matches_batch_reference(
    spark, deliver, warehouse, stopped_at, configure, job, last_table_of_a_batch
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    data_dir = deliver(**shuffled_input())
    with stopped_at(last_table_of_a_batch, commit=2):
        job(spark, data_dir, warehouse_dir=warehouse)
    expected = rows(run_reference_sql(data_dir, job.__name__))
    assert len(expected) > 1
    assert_close(rows(job(spark, data_dir, warehouse_dir=warehouse)), expected)
    statuses = [
        status
        for (status,) in rows(Lake(spark, data_dir, warehouse).log.read(), "status")
    ]
    assert statuses.count("FAILED") == 1 and statuses.count("SUCCESS") >= 3


def test_streamed_match_upserts_are_reapplied_after_table_reload(
    spark, deliver, warehouse
):
    correction = make_record(1, "match", match(1, score="2 - 0"))
    data_dir = deliver(raw_matches=[match(1, score="-")], scraped_records=[correction])
    stream_match_upsert(spark, data_dir, warehouse_dir=warehouse)
    assert rows(load_matches(spark, data_dir, warehouse_dir=warehouse), "score") == [
        ("-",)
    ]
    assert rows(
        stream_match_upsert(spark, data_dir, warehouse_dir=warehouse), "score"
    ) == [("2 - 0",)]


def test_late_success_appended_to_input_file_splits_outage(spark, deliver, warehouse):
    options = {"warehouse_dir": warehouse, "settings": Settings(stream_batches=1)}
    failures = [log_row("a", minute, "FAILED") for minute in (1, 2, 4)]
    alerts_df = stream_run_failure_alerts(spark, deliver(job_runs=failures), **options)
    assert rows(alerts_df, "failed_runs", "recovered_at") == [(3, None)]
    alerts_df = stream_run_failure_alerts(
        spark, deliver(job_runs=[*failures, log_row("a", 3, "SUCCESS")]), **options
    )
    assert [
        (runs, end and end.minute)
        for runs, end in rows(alerts_df, "failed_runs", "recovered_at")
    ] == [(1, None), (2, 3)]


def test_game_tables_reflect_latest_successful_fetch_as_files_arrive(
    spark, tmp_path, warehouse, stopped_at
):
    source_dir = Path(tmp_path, "game_pages.parquet")
    source_dir.mkdir()

    def write_fetches(name, *fetches):
        pq.write_table(
            arrow_table("game_pages", list(fetches)), source_dir / f"{name}.parquet"
        )

    write_fetches(
        "first",
        *(
            make_fetch(game_url(game), simple_game_page(), minute=10)
            for game in (1, 2, 3, 4)
        ),
    )
    assert (
        stream_game_page_ingest(spark, tmp_path, warehouse_dir=warehouse).count() == 8
    )
    write_fetches(
        "second",
        make_fetch(game_url(1), simple_game_page("Newer"), minute=20),
        make_fetch(game_url(2), simple_game_page("Older"), minute=5),
        make_fetch(game_url(3), simple_game_page("Refused"), minute=20, status=500),
        make_fetch(game_url(4), "<h1>Removed</h1>", minute=20),
    )
    with stopped_at("player_rows"):
        stream_game_page_ingest(spark, tmp_path, warehouse_dir=warehouse)
    teams_df = stream_game_page_ingest(spark, tmp_path, warehouse_dir=warehouse)

    expected_blue_teams = [
        (game_url(1), "Newer"),
        (game_url(2), "Owls"),
        (game_url(3), "Owls"),
    ]
    assert (
        rows(teams_df.where("side_no = 1"), "game_url", "team") == expected_blue_teams
    )
    lake = Lake(spark, tmp_path, warehouse)
    common_columns = ("game_url", "fetch_id", "team")
    assert rows(lake.table("live", "player_rows").read(), *common_columns) == rows(
        teams_df, *common_columns
    )
    rejects_df = lake.table("rejects", "streamed_game_pages").read()
    assert rows(rejects_df, "url", "reason") == [
        (game_url(3), "failed_fetch"),
        (game_url(4), "no_rows"),
    ]


def test_library_job_failure_opens_alert_and_next_success_closes_it(
    spark, deliver, warehouse, stopped_at
):
    data_dir = deliver()
    with stopped_at("matches"):
        load_matches(spark, data_dir, warehouse_dir=warehouse)
    for is_open in (True, False):
        [alert] = stream_run_failure_alerts(
            spark, data_dir, warehouse_dir=warehouse
        ).collect()
        assert (alert.job_name, alert.recovered_at is None) == (
            "staging.matches",
            is_open,
        )
        load_matches(spark, data_dir, warehouse_dir=warehouse)


def test_crawled_pages_in_warehouse_are_streamed_exactly_once(
    spark, deliver, warehouse
):
    data_dir = deliver(game_pages=[make_fetch("delivered", "x")])
    crawled_table = Lake(spark, data_dir, warehouse).extendable("game_pages")
    for expected in (2, 3):
        crawled_table.append(
            spark.createDataFrame(
                arrow_table("game_pages", [make_fetch("crawled", "x")])
            )
        )
        hourly_df = stream_fetch_error_windows(spark, data_dir, warehouse_dir=warehouse)
        assert rows(hourly_df, "page_kind", "fetches") == [("game", expected)]


def test_alerts_do_not_require_input_run_log(spark, tmp_path, warehouse):
    with pytest.raises(ValueError), Lake(spark, tmp_path, warehouse).log.run("own job"):
        raise ValueError
    alerts_df = stream_run_failure_alerts(spark, tmp_path, warehouse_dir=warehouse)
    assert rows(alerts_df, "job_name", "recovered_at") == [("own job", None)]
