"""Generate a synthetic league with known structure and some deliberately corrupted rows.

Champions have roles and strengths, players have roles and champion pools, and one team plays a
third of all games. This gives the ML models a signal to learn and the operators a hot key.
"""

import math
import random
from datetime import date, timedelta

from matchlake.domain import ROLES
from tests.support import line, match, role, team_row, tournament

NUM_GAMES = 900
HOT_TEAM = "Pick-up Five"
TEAMS = [
    HOT_TEAM,
    "Kings' Guard",
    "Étoiles",
    "战队",
    "Owls",
    "owls",
    "Foxes, Ltd",
    "Newts",
    "Otters",
]
CHAMPIONS = {
    position: [
        f"{position.title()}{suffix}" for suffix in (*"0123456789", " Fo", "'Ka")
    ]
    for position in ROLES
}
_MALFORMED_VALUES = (None, "", "None", "-", "1e3", " 1", "٣", "['cut")


def _champion_strength(champion: str) -> float:
    return {"0": 1.2, "1": 1.2, "2": -1.2, "3": -1.2}.get(champion[-1], 0.0)


def _squad(team: str, position: str) -> list[str]:
    return [f"{team} {position} {index}" for index in range(3)]


def _simulate_game(rng: random.Random, game_id: int) -> tuple[list[dict], list[dict]]:
    teams = (
        rng.sample(TEAMS[1:], 2)
        if game_id % 3
        else rng.sample([HOT_TEAM, rng.choice(TEAMS[1:])], 2)
    )
    lineups = {}
    for team in teams:
        player_indices = [rng.randrange(3) for _ in ROLES]
        # Each player's champion pool is every second champion of their role.
        lineups[team] = [
            (
                _squad(team, position)[index],
                rng.choice(CHAMPIONS[position][index % 2 :: 2]),
            )
            for position, index in zip(ROLES, player_indices)
        ]
    blue, red = (
        sum(_champion_strength(champion) for _, champion in lineups[team])
        for team in teams
    )
    winner = teams[rng.random() > 1 / (1 + math.exp(red - blue - 0.2))]
    first_blood = rng.choice([winner, *teams])
    first_tower = rng.choice([winner, winner, *teams])

    team_rows, player_rows = [], []
    for team, side in zip(teams, ("blue", "red")):
        won = team == winner
        team_rows.append(
            team_row(
                game_id,
                team,
                "WIN" if won else "LOSS",
                picks=rng.sample([champion for _, champion in lineups[team]], 5),
                bans=[
                    "No ban",
                    *(rng.choice(CHAMPIONS[position]) for position in ROLES[:3]),
                ],
                kills=str(rng.randrange(20)),
                dragons=str(rng.randrange(3 + won)),
                barons=str(rng.randrange(2 + won)),
                gold=f"{rng.randrange(500, 700) / 10}k",
                first_blood=str(team == first_blood),
                first_tower=str(team == first_tower),
            )
        )
        for player, champion in lineups[team]:
            kda = [rng.randrange(9) for _ in range(3)]
            player_rows.append(
                line(
                    game_id,
                    player,
                    team,
                    champion,
                    kda,
                    team_side=side,
                    cs=str(rng.randrange(400)),
                )
            )
    return team_rows, player_rows


def _make_player_summary(
    rng: random.Random, player_id: int, name: str, position: str, season: str
) -> dict:
    role_index = ROLES.index(position)
    metrics = ("avg_kills", "avg_deaths", "avg_assists", "csm", "gpm", "dpm")
    return {
        "name": name,
        "link": f"./player-stats/{player_id}/",
        "season": season,
        "split": "Spring",
        "games": str(rng.randrange(5, 40)),
        **{
            metric: f"{(role_index * (index + 1)) % 7 + rng.gauss(2, 0.3):.2f}"
            for index, metric in enumerate(metrics)
        },
    }


def corrupt_rows(
    rng: random.Random, table_rows: list[dict], fraction: float
) -> list[dict]:
    """Shuffle the rows and inject malformed values, exact duplicates and conflicting versions."""
    result = []
    for row in table_rows:
        corrupted = {**row, rng.choice(list(row)): rng.choice(_MALFORMED_VALUES)}
        result += (
            rng.choice([[corrupted], [row, row], [row, corrupted]])
            if rng.random() < fraction
            else [row]
        )
    return rng.sample(result, len(result))


def generate_league() -> dict[str, list[dict]]:
    rng = random.Random(7)
    matches, team_rows, player_rows = [], [], []
    for game_id in range(NUM_GAMES):
        day = date(2024, 10, 1) + timedelta(days=game_id * 600 // NUM_GAMES)
        # Some games have no match record, and therefore no date.
        if game_id % 50:
            matches.append(
                match(game_id, tournament=f"Cup {day.year}", match_date=str(day))
            )
        game_rows = _simulate_game(rng, game_id)
        team_rows += game_rows[0]
        player_rows += game_rows[1]
    players = [
        (name, position)
        for team in TEAMS
        for position in ROLES
        for name in _squad(team, position)
    ]
    summaries = [
        _make_player_summary(rng, player_id, name, position, season)
        for player_id, (name, position) in enumerate(
            [*players, ("Never Fielded", "MID")]
        )
        for season in ("S15", "S16")
    ]
    return {
        "raw_tournaments": [
            tournament(f"Cup {year}", f"S{year - 2010}") for year in (2024, 2025, 2026)
        ],
        "raw_matches": corrupt_rows(rng, matches, 0.02),
        "raw_games": corrupt_rows(rng, team_rows, 0.04),
        "raw_player_games": corrupt_rows(rng, player_rows, 0.02),
        "raw_players": [*corrupt_rows(rng, summaries, 0.1), {"name": "No Figures"}],
        "raw_champ_roles": [
            role(name, position) for position in ROLES for name in CHAMPIONS[position]
        ],
    }
