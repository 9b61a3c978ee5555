"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Ordered columns of the string-typed raw tables, excluding the trailing ``extras`` column.
TOURNAMENT_FIELDS = "trname region nbgames avgtime firstgame lastgame season".split()
PLAYER_MEASURES = (
    "games winrate kda avg_kills avg_deaths avg_assists csm gpm kp dmg_pct gold_pct v_pct dpm "
    "vspm wpm wcpm vwpm gd15 csd15 xpd15 fb_pct fb_victim_pct penta_kills solo_kills"
).split()
PLAYER_FIELDS = ["name", "link", "country", *PLAYER_MEASURES, "season", "split"]
MATCH_FIELDS = (
    "match_name tournament match_url team1 team2 winner loser score match_type patch match_date "
    "bo game_urls"
).split()
GAME_FIELDS = (
    "team result kills towers dragons barons gold first_blood first_tower dragon_types bans picks "
    "game_url"
).split()
PLAYER_GAME_FIELDS = "game_url game_number player_name team team_side champion kills deaths assists cs".split()

# Maps each ``raw_teams`` column to its header on the team listing page.
TEAM_HEADERS = {
    "name": "Name",
    "season": "Season",
    "region": "Region",
    "games": "Games",
    "winrate": "Win rate",
    "kd": "K:D",
    "gpm": "GPM",
    "gdm": "GDM",
    "gameduration": "Game duration",
    "first_pick_pct": "FP%",
    "blue_side_pct": "Blue%",
    "killspergame": "Kills / game",
    "deathspergame": "Deaths / game",
    "towerskilled": "Towers killed",
    "towerslost": "Towers lost",
    "fbpercent": "FB%",
    "ftpercent": "FT%",
    "dragspergame": "DRAPG",
    "dragpercent": "DRA%",
    "vgpergame": "VGPG",
    "heraldpercent": "HER%",
    "avgdrags15": "DRA@15",
    "tdat15": "TD@15",
    "gdat15": "GD@15",
    "platespergame": "PPG",
    "baronpergame": "NASHPG",
    "baronpercent": "NASH%",
    "cspm": "CSM",
    "dpm": "DPM",
    "wpm": "WPM",
    "visionwardspm": "VWPM",
    "wardsclearedpm": "WCPM",
}
TEAM_MEASURES = [
    column for column in TEAM_HEADERS if column not in ("name", "season", "region")
]


def _schema(*names: str, **types: DataType) -> StructType:
    """Build a schema whose columns default to strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


_FETCH_TYPES = {
    "fetch_id": LongType(),
    "fetched_at": TimestampType(),
    "http_status": IntegerType(),
}
REQUEST_FIELDS = ["url", "page_kind", "season", "split", "role_name", "tournament"]

SCHEMAS = {
    "raw_tournaments": _schema(*TOURNAMENT_FIELDS, "extras"),
    "raw_players": _schema(*PLAYER_FIELDS, "extras"),
    "raw_teams": _schema(*TEAM_HEADERS, "split", "extras"),
    "raw_matches": _schema(*MATCH_FIELDS, "extras"),
    "raw_games": _schema(*GAME_FIELDS, "extras"),
    "raw_player_games": _schema(*PLAYER_GAME_FIELDS, "extras"),
    "raw_champ_roles": _schema("champion_name", "primary_role", "secondary_role"),
    "game_pages": _schema(
        "fetch_id", "url", "fetched_at", "http_status", "html", **_FETCH_TYPES
    ),
    "listing_pages": _schema(
        "fetch_id", *REQUEST_FIELDS, "fetched_at", "http_status", "body", **_FETCH_TYPES
    ),
    "scraped_records": _schema(
        "record_id",
        "record_kind",
        "scraped_at",
        "payload",
        record_id=LongType(),
        scraped_at=TimestampType(),
    ),
    "site_responses": _schema(
        "response_id",
        "url",
        "elapsed_ms",
        "http_status",
        "body",
        response_id=LongType(),
        elapsed_ms=IntegerType(),
        http_status=IntegerType(),
    ),
    "job_runs": _schema(
        "job_name", "run_timestamp", "status", "records_processed", "error"
    ),
    "failed_scrapes": _schema("job_name", "identifier", "failed_at", "retried"),
}
