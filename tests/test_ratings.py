from collections import Counter, defaultdict
from datetime import date

import pytest

from matchlake.ml.ratings import (
    fit_strength_ratings,
    team_elo_ratings,
    team_strength_ratings,
)
from tests.support import assert_close, run_reference_sql, rows


def test_elo_ratings_match_reference_implementation(spark, league):
    games_by_quarter = defaultdict(lambda: defaultdict(list))
    facts = run_reference_sql(league, "team_game_facts")
    for day, team, opponent, win in rows(
        facts, "match_date", "team", "opponent", "win"
    ):
        if day:
            games_by_quarter[date(day.year, (day.month - 1) // 3 * 3 + 1, 1)][
                team
            ].append((opponent, win))
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for quarter in sorted(games_by_quarter):
        prev_ratings = ratings.copy()
        for team, games in games_by_quarter[quarter].items():
            wins_above_expected = sum(
                win - 1 / (1 + 10 ** ((prev_ratings[other] - prev_ratings[team]) / 400))
                for other, win in games
            )
            ratings[team] += 32 * min(1, 10 / len(games)) * wins_above_expected
            expected.append(
                (team, quarter, len(games), sum(win for _, win in games), ratings[team])
            )
    assert len(games_by_quarter) > 4
    assert_close(rows(team_elo_ratings(spark, league)), expected)


def max_likelihood_strengths(games: list[tuple[str, str, bool]]) -> dict[str, float]:
    matchup_counts = Counter((team, opponent) for team, opponent, _ in games)
    wins = Counter(team for team, _, win in games if win)
    strengths = {team: 1.0 for team, _ in matchup_counts}
    for _ in range(5_000):
        denominators = {
            team: 10 / (strength + 1) for team, strength in strengths.items()
        }
        for (team, opponent), count in matchup_counts.items():
            denominators[team] += count / (strengths[team] + strengths[opponent])
        strengths = {team: (wins[team] + 5) / denominators[team] for team in strengths}
    return strengths


def test_strengths_are_within_one_percent_of_max_likelihood_estimate(spark, league):
    games = rows(
        run_reference_sql(league, "team_game_facts"), "team", "opponent", "win"
    )
    actual = dict(rows(team_strength_ratings(spark, league), "team", "strength"))
    assert actual == pytest.approx(max_likelihood_strengths(games), rel=0.01)


def test_strengths_are_finite_for_unbeaten_and_winless_teams(spark):
    winner_loser_pairs = [("Unbeaten", "Middling")] * 300 + [
        ("Middling", "Winless"),
        ("Far", "Away"),
        ("Away", "Far"),
    ]
    games = [
        row
        for winner, loser in winner_loser_pairs
        for row in ((winner, loser, True), (loser, winner, False))
    ]
    facts_df = spark.createDataFrame(games, "team string, opponent string, win boolean")
    actual = dict(rows(fit_strength_ratings(facts_df), "team", "strength"))
    assert actual == pytest.approx(max_likelihood_strengths(games), rel=0.01)
