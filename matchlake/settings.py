"""Run configuration that can be changed without editing job code."""

from dataclasses import dataclass, fields
from datetime import date

# Accepted types for values loaded from TOML, keyed by the type of the setting's default.
_COMPATIBLE_TYPES = {
    tuple: (tuple, list),
    float: (float, int),
    type(None): (type(None), str),
}


@dataclass(frozen=True)
class Settings:
    """Seasons, thresholds, batch sizes and optional corrections shared by all jobs."""

    # Source site and the crawler's concurrency, timeout and retry limits.
    site_url: str = "https://stats.example"
    fetch_tasks: int = 6
    fetch_connections_per_task: int = 5
    fetch_timeout_seconds: float = 60.0
    fetch_attempts: int = 3
    fetch_pause_seconds: float = 2.0

    # If set, views over stored tables are also saved in this catalog database for other sessions.
    catalog_database: str | None = None

    # Seasons that the models treat as current and recent.
    current_season: str = "S16"
    recent_seasons: tuple[str, ...] = ("S15", "S16")
    # ML models are trained on games before this date and evaluated on the rest.
    holdout_start: date = date(2026, 1, 1)

    # Minimum sample sizes for reporting.
    min_player_games: int = 10
    min_team_games: int = 5
    min_secondary_role_picks: int = 5

    # Approximate number of games per ingestion chunk. Each chunk is committed independently.
    games_per_chunk: int = 1_000_000
    # Number of pending games in each batch assigned to a fetcher.
    games_per_work_lot: int = 200

    # A stream processes its backlog in at least ``stream_batches`` batches, given enough files.
    stream_batches: int = 3
    max_files_per_batch: int = 1000

    # Optional corrections, disabled by default so that existing mart metrics do not change.
    # Preserve spaces and apostrophes in the champion names of the draft marts.
    true_champion_names: bool = False
    # Treat a winner of "" or "None" as missing, which drops drawn and unplayed matches.
    decided_matches_only: bool = False
    # Sort seasons numerically, so that S16 comes after S9.
    numeric_season_order: bool = False
    # Join every game in a series to its match, not just the first game.
    match_every_game: bool = False
    # Treat an unknown season, region or patch as a single context and compute its rates.
    merge_unknown_contexts: bool = False
    # Exclude full-season team rows, which duplicate the per-split data.
    single_splits_only: bool = False

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            expected_type = type(setting.default)
            if not isinstance(
                value, _COMPATIBLE_TYPES.get(expected_type, expected_type)
            ):
                raise TypeError(
                    f"{setting.name} must be like {setting.default!r}, not {value!r}"
                )
            if expected_type is int and value < 1:
                raise ValueError(f"{setting.name} must be at least 1")
