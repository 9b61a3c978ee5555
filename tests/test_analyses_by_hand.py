"""Check analyses of a few synthetic games against hand-calculated results."""

from datetime import date

import pytest

from matchlake.jobs import discover_jobs
from tests.support import (
    assert_close,
    line,
    match,
    role,
    rows,
    team_row,
    tournament,
    write_tables,
)

JOBS = discover_jobs()
LINEUP = ["Ana", "Bo", "Cy", "Di", "Ed"]


@pytest.fixture(scope="module")
def cup(tmp_path_factory) -> str:
    """Write four games: 1 and 2 on patch 16.2, 3 on 16.10, and 4 without a parent match."""
    games = [
        team_row(
            1, "Owls", "WIN", ["Ka", "Lo Sun"], ["Zu", "No ban"], gold="5k", dragons="2"
        ),
        team_row(
            1, "Foxes", "LOSS", ["Mi"], "['Ka', 'Lo Sun', 'cu", gold="3k", dragons="1"
        ),
        team_row(2, "Owls", "LOSS", ["Ka", "Lo Sun", "Ka"], gold="4k", dragons="3"),
        team_row(2, "Foxes", "WIN", ["Ka"], ["Lo Sun"], gold="5k", dragons="3"),
        team_row(
            3,
            "Owls",
            "WIN",
            ["Mi"],
            first_blood="False",
            dragon_types="['Sea', 'Sea', '']",
        ),
        team_row(
            3, "Foxes", "LOSS", first_blood="True", dragon_types="['Sea', 'Old Ash']"
        ),
        team_row(
            4, "Owls", "LOSS", ["Mi"], first_blood="True", dragon_types="['Sea', 'cut"
        ),
        team_row(4, "Foxes", "WIN", dragon_types="['Sea']"),
    ]
    lineups = {1: LINEUP, 2: LINEUP, 3: [*LINEUP[:4], "Fe"], 4: [*LINEUP, "Fe"]}
    player_games = [
        line(game, player) for game, players in lineups.items() for player in players
    ]
    return write_tables(
        tmp_path_factory.mktemp("cup"),
        raw_tournaments=[tournament()],
        raw_matches=[
            match(1, 2, patch="16.2"),
            match(3, patch="16.10", match_date="2026-02-01"),
        ],
        raw_games=games,
        raw_player_games=[
            *player_games,
            line(1, "Gus", "Foxes", "Mi", team_side="red"),
        ],
        raw_champ_roles=[
            role("Ka", "MID"),
            role("Mi", "MID"),
            role("Lo Sun", "TOP", "MID"),
        ],
    )


EXPECTED_CUP_RESULTS = {
    "champion_patch_shifts": [
        *(("16.2", name, 1.0, None, None) for name in ("Ka", "Lo Sun")),
        *(("16.2", name, 0.5, None, None) for name in ("Mi", "Zu")),
        *(("16.10", name, 0.0, "16.2", -1.0) for name in ("Ka", "Lo Sun")),
        ("16.10", "Mi", 1.0, "16.2", 0.5),
        ("16.10", "Zu", 0.0, "16.2", -0.5),
    ],
    "champion_synergy_pairs": [("Ka", "Lo Sun", 2, 1, 0.5, 2 * 6 / (3 * 2))],
    "champion_counter_pairs": [
        ("Ka", "Ka", 2, 1, 0.5, 0.0, True),
        ("Ka", "Lo Sun", 1, 1, 1.0, 1000.0, False),
        ("Ka", "Mi", 1, 1, 1.0, 2000.0, True),
        ("Lo Sun", "Ka", 1, 0, 0.0, -1000.0, False),
        ("Lo Sun", "Mi", 1, 1, 1.0, 2000.0, False),
        ("Mi", "Ka", 1, 0, 0.0, -2000.0, True),
        ("Mi", "Lo Sun", 1, 0, 0.0, -2000.0, False),
    ],
    "side_objective_win_rates": [
        ("S16", "NRD", "blue_side", 1, 1, 1.0),
        ("S16", "NRD", "first_blood", 1, 0, 0.0),
        ("S16", "NRD", "more_dragons", 1, 1, 1.0),
    ],
    "dragon_type_win_rates": [
        (None, "Sea", 1, 1, 1, 1.0),
        ("S16", "Old Ash", 1, 1, 0, 0.0),
        ("S16", "Sea", 1, 1, 0, 0.0),
        ("S16", "Sea", 2, 1, 1, 1.0),
    ],
    "head_to_head_records": [
        ("Foxes", "Owls", 4, 2, 2, -500.0, date(2026, 2, 1), date(2026, 3, 1), "Foxes")
    ],
    "lineup_records": [
        ("Owls", *LINEUP, 2, 1, date(2026, 3, 1), date(2026, 3, 1), 2 / 3),
        ("Owls", *LINEUP[:4], "Fe", 1, 1, date(2026, 2, 1), date(2026, 2, 1), 1 / 3),
    ],
    "team_draft_tendencies": [
        ("Foxes", "Mi", 1, 0, 0.0, 1, 1.0, 0.0),
        *(("Foxes", name, 0, 1, 0.0, 1, 0.0, 1.0) for name in ("Ka", "LoSun", "cu")),
        ("Owls", "Ka", 3, 0, 0.333, 3, 1.0, 0.0),
        ("Owls", "LoSun", 2, 0, 0.5, 3, 0.667, 0.0),
        ("Owls", "Mi", 1, 0, 1.0, 3, 0.333, 0.0),
        ("Owls", "Zu", 0, 1, 0.0, 3, 0.0, 0.333),
    ],
    "player_bans_against": [(player, "Ka", "S16", "NRD", 1, 1.0) for player in LINEUP],
    "player_bans_against_true_names": [
        (player, champion, "S16", "NRD", ban_count, share)
        for player in LINEUP
        for champion, ban_count, share in (("Ka", 1, 0.333), ("Lo Sun", 2, 0.667))
    ],
}


@pytest.mark.parametrize("name", EXPECTED_CUP_RESULTS)
def test_job_matches_hand_calculated_results(spark, cup, name):
    assert_close(rows(JOBS[name](spark, cup)), EXPECTED_CUP_RESULTS[name])


def test_rollup_distinguishes_null_dimensions_from_grand_total(spark, cup):
    rollup = (
        JOBS["champion_meta_rollup"](spark, cup)
        .where("champion = 'Mi'")
        .drop("champion")
    )
    assert_close(
        rows(rollup),
        [
            ("all", None, None, None, 4, 3, 0, 1, 0.75, 1 / 3),
            ("season", "S16", None, None, 3, 2, 0, 1, 2 / 3, 0.5),
            ("region", "S16", "NRD", None, 3, 2, 0, 1, 2 / 3, 0.5),
            ("patch", "S16", "NRD", "16.2", 2, 1, 0, 0, 0.5, 0.0),
            ("patch", "S16", "NRD", "16.10", 1, 1, 0, 1, 1.0, 1.0),
            *(
                (level, *[None] * 3, 1, 1, 0, 0, 1.0, 0.0)
                for level in ("season", "region", "patch")
            ),
        ],
    )


def test_tied_teams_share_a_rank_in_standings(spark, deliver):
    results = [*zip("AABCE", "BCDDD"), ("None", "None"), ("A", "A"), ("A", "")]
    matches = [
        match(n, winner=winner, loser=loser)
        for n, (winner, loser) in enumerate(results)
    ]
    data_dir = deliver(
        raw_matches=[*matches, match(99, tournament="", winner="A", loser="B")]
    )
    assert [row[1:] for row in rows(JOBS["tournament_standings"](spark, data_dir))] == [
        ("A", 2, 0, 1.0, 1),
        ("B", 1, 1, 0.5, 3),
        ("C", 1, 1, 0.5, 3),
        ("D", 0, 3, 0.0, 5),
        ("E", 1, 0, 1.0, 2),
    ]


def test_team_summaries(spark, deliver):
    columns = ("name", "season", "split", "games", "winrate", "gpm", "gameduration")
    summaries = [
        ("Owls", "S15", "Spring", "5", "20%", "1e3", "30:00"),
        ("Owls", "S16", None, "15", "60", "2000", "-"),
        ("Owls", "S16", "ALL", "15", "60", "2000", "1:2:3"),
        ("Owls", "S14", "Spring", "0", "100%", " .5 ", None),
        ("Foxes", "S16", "ALL", "4", None, "NaN", None),
    ]
    data_dir = deliver(raw_teams=[dict(zip(columns, row)) for row in summaries])
    careers_df = JOBS["team_career_totals"](spark, data_dir)
    assert_close(rows(careers_df), [("Owls", 2, 20, 0.5, 2000.0, 1800.0)])
    assert rows(JOBS["team_split_stats"](spark, data_dir), "season", "split") == [
        ("S15", "Spring"),
        ("S16", None),
    ]
    unpivoted_df = JOBS["team_measures_long"](spark, data_dir)
    assert unpivoted_df.count() == 29 * len(summaries)
    parsed_df = unpivoted_df.where("measure != 'games' AND measure_value IS NOT NULL")
    assert set(rows(parsed_df, "measure", "measure_value")) == {
        ("winrate", 60.0),
        ("gpm", 1000.0),
        ("gpm", 2000.0),
        ("gpm", 0.5),
        ("gameduration", 3000.0),
    }


def test_player_summaries(spark, deliver):
    columns = ("name", "country", "season", "split", "games", "winrate", "kda")
    summaries = [
        ("Old", "DK", "S9", "Summer", "30", "100%", None),
        ("Newer", "SE", "S16", "Winter", "10", "0%", "2.5"),
        ("Zed", "FI", "S16", "Spring", None, "50%", "9"),
        ("Newest", None, "S16", "Spring", "-1", "50%", "9"),
        ("Whole", "NO", "S16", "ALL", "9", "50%", "9"),
    ]
    players = [dict(zip(columns, row), link="./player-stats/7/") for row in summaries]
    data_dir = deliver(raw_players=[*players, players[1] | {"link": "#"}])
    assert rows(JOBS["player_career_totals"](spark, data_dir)) == [
        (7, "Newest", None, 4, 9, 16, 40, 0.75, 2.5)
    ]
    assert rows(
        JOBS["player_season_stats"](spark, data_dir), "player_name", "games", "winrate"
    ) == [("Newer", 10, 0.0), ("Newer", 10, 0.0), ("Old", 30, 1.0)]


def test_leaderboard_tie_breaking_and_median_with_even_player_count(spark, deliver):
    records = {
        "Deathless": (10, (1, 0, 0)),
        "Bo": (10, (2, 1, 2)),
        "More games": (11, (2, 1, 2)),
        "Ana": (10, (2, 1, 2)),
        "Low": (10, (1, 1, 0)),
        "Lower": (10, (1, 2, 0)),
        "Lowest": (10, (0, 1, 0)),
        "Middling": (10, (1, 1, 1)),
        "Too few": (9, (9, 1, 9)),
    }
    data_dir = deliver(
        raw_tournaments=[tournament()],
        raw_matches=[match(*range(11))],
        raw_games=[
            team_row(n, *side)
            for n in range(11)
            for side in (["Owls"], ["Foxes", "LOSS"])
        ],
        raw_player_games=[
            line(n, name, kda=kda)
            for name, (games, kda) in records.items()
            for n in range(games)
        ],
    )
    leaderboard = JOBS["player_leaderboards"](spark, data_dir)
    assert [row[1:] for row in rows(leaderboard, "place", "player_name", "kda")] == [
        ("Deathless", 10.0),
        ("More games", 4.0),
        ("Ana", 4.0),
        ("Bo", 4.0),
        ("Middling", 2.0),
        ("Low", 1.0),
        ("Lower", 0.5),
        ("Lowest", 0.0),
    ]
    assert set(rows(leaderboard, "median_kda")) == {(3.0,)}
