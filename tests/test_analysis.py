"""Check analyses that cannot be expressed in SQL against brute-force implementations."""

import json
import math
import random
from collections import Counter, defaultdict

import pytest

from matchlake import Lake
from matchlake.analysis.champions import (
    approx_champion_player_counts,
    approx_stat_quantiles,
)
from matchlake.analysis.compositions import frequent_champion_sets
from matchlake.analysis.networks import player_identity_groups, teammate_groups
from matchlake.analysis.players import (
    approx_similar_players,
    player_leaderboards,
    player_team_stints,
)
from matchlake.analysis.teams import team_recent_form
from matchlake.quality.rules import warehouse_quality_tests
from tests.support import (
    assert_close,
    run_reference_sql,
    reference_components,
    game_url,
    line,
    rows,
    team_row,
)


@pytest.mark.parametrize(
    "job", [team_recent_form, player_team_stints, player_leaderboards]
)
def test_ordered_analyses_match_sql_when_groups_span_partitions(
    spark, league, many_partitions, job
):
    assert_close(
        rows(job(spark, league)), rows(run_reference_sql(league, job.__name__))
    )


def test_distinct_counts_are_within_five_percent(spark, league):
    player_games = defaultdict(list)
    facts = run_reference_sql(league, "player_game_facts")
    for champion, season, *player_team in rows(
        facts, "champion", "season", "player_name", "team"
    ):
        if champion is not None:
            player_games[champion, "season", season].append(player_team)
            player_games[champion, "all", None].append(player_team)
    estimates = {
        row[:3]: row[3:] for row in rows(approx_champion_player_counts(spark, league))
    }
    assert estimates.keys() == player_games.keys()
    for key, (games, *distinct_counts) in estimates.items():
        assert games == len(player_games[key])
        assert distinct_counts == pytest.approx(
            [len(set(names)) for names in zip(*player_games[key])], rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_one_percent(spark, league):
    values = defaultdict(list)
    for row in run_reference_sql(league, "load_player_games").to_pylist():
        for stat in ("kills", "deaths", "assists", "cs"):
            if row["champion"] not in (None, "", "None") and row[stat] is not None:
                values[row["champion"], stat].append(row[stat])
    actual = {row[:2]: row[2:] for row in rows(approx_stat_quantiles(spark, league))}
    assert actual.keys() == values.keys()
    for key, (count, *quantiles) in actual.items():
        assert count == len(values[key])
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, other in enumerate(sorted(values[key]), 1)
                if other == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_similar_players_are_exact_in_a_small_league(spark, league):
    pools = defaultdict(Counter)
    for player, champion in rows(
        run_reference_sql(league, "player_game_facts"), "player_name", "champion"
    ):
        if champion is not None:
            pools[player][champion] += 1
    pools = {player: pool for player, pool in pools.items() if pool.total() >= 10}

    def dot(a, b):
        return sum(games * pools[b][champion] for champion, games in pools[a].items())

    expected = []
    for player in pools:
        cosines = {
            other: math.sqrt(
                dot(player, other) ** 2 / (dot(player, player) * dot(other, other))
            )
            for other in pools
        }
        nearest = sorted(
            cosines.keys() - {player}, key=lambda other: (-cosines[other], other)
        )[:5]
        expected += [
            (player, rank, other, cosines[other])
            for rank, other in enumerate(nearest, 1)
        ]
    assert_close(rows(approx_similar_players(spark, league)), expected)


@pytest.mark.parametrize("crowd_size", [5, 80], ids=["ordinary", "crowded"])
def test_teammate_groups(spark, deliver, many_partitions, crowd_size):
    rng = random.Random(9)
    names = [f"{rng.choice('aZé战')}{number}" for number in range(120)]
    lineups = [tuple(names[start : start + 2]) for start in range(20)]
    lineups += [
        tuple(rng.sample(names[30:], size)) for size in [3] * 15 + [crowd_size] * 3
    ]
    lineups += [lineups[0], lineups[-1], ("Alone",)]
    data_dir = deliver(
        raw_games=[
            team_row(game, *side)
            for game in range(len(lineups))
            for side in (("Owls",), ("Foxes", "LOSS"))
        ],
        raw_player_games=[
            line(game, name)
            for game, lineup in enumerate(lineups)
            for name in (*lineup, "None")
        ],
    )
    components = reference_components(lineups)
    sizes = Counter(components.values())
    expected = [
        (
            name,
            component,
            sizes[component],
            len({other for lineup in lineups if name in lineup for other in lineup})
            - 1,
        )
        for name, component in components.items()
    ]
    assert rows(teammate_groups(spark, data_dir)) == sorted(expected)


def test_identity_groups(spark, deliver):
    pairs = [
        (1, "Ana"),
        (1, "Ana"),
        (2, "ana"),
        (2, "Bo"),
        (4, "Cy"),
        (3, "Cy"),
        (7, "Di"),
        (6, "Di"),
        (6, "Ed"),
        (5, "Ed"),
    ]
    players = [
        {"name": name, "link": f"./player-stats/{player_id}/"}
        for player_id, name in pairs
    ]
    data_dir = deliver(raw_players=[*players, {"name": "Ana", "link": "#"}])
    assert rows(player_identity_groups(spark, data_dir)) == [
        (1, "Ana", 1, 1, 1, "clear"),
        (2, "Bo", 2, 1, 2, "renamed"),
        (2, "ana", 2, 1, 2, "renamed"),
        (3, "Cy", 3, 2, 1, "shared"),
        (4, "Cy", 3, 2, 1, "shared"),
        *((*pair, 5, 3, 2, "mixed") for pair in sorted(pairs[6:])),
    ]


def test_frequent_itemsets_avoid_combinatorial_explosion_on_oversized_pick_lists(
    spark, deliver
):
    oversized_picks = ["A", "B", "C", *(f"Rare {number}" for number in range(20_000))]
    drafts = [
        oversized_picks,
        oversized_picks,
        ["C", "B", "A", "A"],
        ["A", "B", "No ban"],
    ]
    games = [
        team_row(game, "Owls", "WIN" if game else "LOSS", picks)
        for game, picks in enumerate(drafts)
    ]
    assert rows(frequent_champion_sets(spark, deliver(raw_games=games))) == [
        ("A + B", 2, 4, 3),
        ("A + B + C", 3, 3, 2),
        ("A + C", 2, 3, 2),
        ("B + C", 2, 3, 2),
    ]


def test_persists_keys_that_fail_a_quality_rule(spark, deliver, warehouse):
    data_dir = deliver(
        raw_games=[
            team_row(1, "Owls"),
            team_row(2, "Owls"),
            team_row(2, "Foxes", "LOSS"),
        ]
    )
    report = warehouse_quality_tests(spark, data_dir, warehouse_dir=warehouse)
    assert rows(report.where("NOT passed")) == [("game_two_teams", 2, 1, False)]
    failing_keys = rows(
        Lake(spark, data_dir, warehouse).table("quality", "failing_keys").read()
    )
    assert [(name, json.loads(key)) for name, key in failing_keys] == [
        ("game_two_teams", {"game_url": game_url(1)})
    ]
