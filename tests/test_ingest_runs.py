from matchlake import Lake
from matchlake.plans.ingests import run_all_ingests, retry_failed_ingests
from tests.made_up_pages import match_cells, match_list, match_summary, simple_game_page
from tests.support import make_fetch, game_url, rows, tournament
from tests.test_streaming import log_row


def test_failure_skips_only_downstream_jobs_and_retry_clears_alert(
    spark, deliver, warehouse
):
    # Simulate clock skew: an earlier run logged with a timestamp far in the future.
    previous_run = log_row("scrape_teams", 0, "FAILED") | {
        "run_timestamp": "2999-01-01T00:00:00"
    }
    data_dir = deliver(
        raw_tournaments=[tournament("Cup"), tournament("Down")],
        listing_pages=[
            match_list("Cup", match_cells(1)),
            match_list("Down", status=503),
            match_summary(1),
        ],
        game_pages=[make_fetch(game_url(1), simple_game_page())],
        job_runs=[previous_run],
    )
    lake = Lake(spark, data_dir, warehouse)
    matches_table = lake.table("raw", "raw_matches")
    matches_table.replace(spark.range(1).toDF("match_name"))

    assert rows(run_all_ingests(spark, data_dir, warehouse_dir=warehouse)) == [
        ("scrape_games", "SKIPPED", None, 0, 0, 0, False),
        ("scrape_load_champ_roles", "SUCCESS", 0, 0, 0, 0, False),
        ("scrape_matches", "FAILED", None, 1, 1, 1, True),
        ("scrape_players", "SUCCESS", 0, 0, 0, 0, False),
        ("scrape_teams", "SUCCESS", 0, 1, 0, 1, False),
        ("scrape_tournaments", "SUCCESS", 0, 0, 0, 0, False),
    ]
    matches_table.replace(Lake(spark, data_dir).read("raw_matches"))
    assert rows(retry_failed_ingests(spark, data_dir, warehouse_dir=warehouse)) == [
        ("scrape_games", "SUCCESS", 2, 0, 0, 0, False),
        ("scrape_load_champ_roles", "SKIPPED", None, 0, 0, 0, False),
        ("scrape_matches", "PARTIAL_FAILURE", 1, 1, 1, 1, False),
        ("scrape_players", "SKIPPED", None, 0, 0, 0, False),
        ("scrape_teams", "SKIPPED", None, 1, 0, 1, False),
        ("scrape_tournaments", "SKIPPED", None, 0, 0, 0, False),
    ]
    assert lake.read("raw_player_games").count() == 2
