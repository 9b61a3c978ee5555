"""Parsing, filtering and deduplication rules for the seven staging tables.

Loads, upserts and data quality reports all share these definitions, so they agree on which values
are parseable and which keys are valid.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.cells import (
    duration_seconds,
    flag,
    gold_amount,
    iso_date,
    lenient_int,
    percent,
    strict_decimal,
    strict_int,
)
from matchlake.functions.text import listed_player_id
from matchlake.operators.dedup import min_row_per_key
from matchlake.operators.shuffles import estimate_shuffle_partitions

ColumnParser = Callable[[Column], Column]


def unchanged(text: Column) -> Column:
    """Return the column as is. This is the identity parser for string columns."""
    return text


class Field(NamedTuple):
    """A staging column with its parser and, if renamed, its raw column name."""

    name: str
    read: ColumnParser = unchanged
    renamed_from: str | None = None

    @property
    def raw_name(self) -> str:
        return self.renamed_from or self.name

    def from_raw(self) -> Column | str:
        return (
            self.raw_name if self.read is unchanged else self.read(F.col(self.raw_name))
        )


def _fields(parser: ColumnParser, names: str) -> list[Field]:
    return [Field(name, parser) for name in names.split()]


@dataclass(frozen=True)
class StagingTable:
    """A typed table with one row per key.

    Attributes:
        key: the staging columns that uniquely identify a row.
        required: raw columns that must be non-null for a row to be accepted.
        empty_is_missing: whether an empty string in a required column also rejects the row.
        hidden: columns excluded from the table's view.
        head: the number of leading non-key columns that models often read without the rest.
        together: key columns used to co-locate small groups of rows for shuffle, dedup and storage.
    """

    name: str
    fields: Sequence[Field]
    key: Sequence[str]
    required: Sequence[str]
    empty_is_missing: bool = True
    hidden: Sequence[str] = ("extras",)
    head: int = 0
    together: Sequence[str] = ()

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def view_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def accepts(self) -> Column:
        """Return a predicate that checks a raw row has all required values. It is never null."""
        predicate_template = (
            "{0} IS NOT NULL AND {0} != ''"
            if self.empty_is_missing
            else "{0} IS NOT NULL"
        )
        return F.expr(
            " AND ".join(predicate_template.format(name) for name in self.required)
        )

    def typed_key(self) -> list[Column | str]:
        """Return the key columns as expressions over the raw table."""
        return [field.from_raw() for field in self.fields if field.name in self.key]

    def typed(self, raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Parse valid rows into the staging schema, keeping duplicates and passthrough columns."""
        field_exprs = [field.from_raw() for field in self.fields]
        return (
            raw_df.where(self.accepts())
            .select(*field_exprs, *passthrough_columns)
            .toDF(*self.columns, *passthrough_columns)
        )

    def load(self, raw_df: DataFrame, head: int = 0) -> DataFrame:
        """Parse raw rows and deduplicate deterministically, keeping the minimum row per key.

        Large tables are shuffled before sorting, as one input split may fill a task's memory.
        """
        partition_keys = self.together or (
            self.key if estimate_shuffle_partitions(raw_df) else ()
        )
        return min_row_per_key(
            self.typed(raw_df), self.key, head=head, together=partition_keys
        )


TOURNAMENTS = StagingTable(
    "tournaments",
    fields=[
        Field("tournament_name", unchanged, "trname"),
        *_fields(unchanged, "region season"),
        Field("number_of_games", lenient_int, "nbgames"),
        Field("game_duration", lenient_int, "avgtime"),
        Field("first_game", iso_date, "firstgame"),
        Field("last_game", iso_date, "lastgame"),
        Field("extras"),
    ],
    key=["tournament_name", "season", "region"],
    required=["trname"],
)

PLAYERS = StagingTable(
    "players",
    fields=[
        Field("player_name", unchanged, "name"),
        Field("player_id", listed_player_id, "link"),
        *_fields(unchanged, "link country season split"),
        Field("games", strict_int),
        Field("winrate", percent),
        *_fields(strict_decimal, "kda avg_kills avg_deaths avg_assists csm gpm"),
        *_fields(percent, "kp dmg_pct gold_pct"),
        Field("vision_pct", percent, "v_pct"),
        *_fields(strict_decimal, "dpm vspm wpm wcpm vwpm gd15 csd15 xpd15"),
        *_fields(percent, "fb_pct fb_victim_pct"),
        *_fields(strict_int, "penta_kills solo_kills"),
        Field("extras"),
    ],
    key=["player_name", "player_id", "season", "split"],
    required=["name"],
    hidden=["player_id", "link", "extras"],
    head=2,
)

TEAMS = StagingTable(
    "teams",
    fields=[
        Field("team_name", unchanged, "name"),
        *_fields(unchanged, "region season split"),
        Field("games", strict_int),
        Field("winrate", percent),
        Field("kda", strict_decimal, "kd"),
        *_fields(strict_decimal, "gpm gdm"),
        Field("game_duration", duration_seconds, "gameduration"),
        *_fields(percent, "first_pick_pct blue_side_pct"),
        Field("kills_per_game", strict_decimal, "killspergame"),
        Field("deaths_per_game", strict_decimal, "deathspergame"),
        Field("towers_killed", strict_decimal, "towerskilled"),
        Field("towers_lost", strict_decimal, "towerslost"),
        Field("fb_pct", percent, "fbpercent"),
        Field("ft_pct", percent, "ftpercent"),
        Field("drags_per_game", strict_decimal, "dragspergame"),
        Field("drag_pct", percent, "dragpercent"),
        Field("vg_per_game", strict_decimal, "vgpergame"),
        Field("herald_pct", percent, "heraldpercent"),
        Field("avg_drags15", strict_decimal, "avgdrags15"),
        Field("td_at15", strict_decimal, "tdat15"),
        Field("gd_at15", strict_decimal, "gdat15"),
        Field("plates_per_game", strict_decimal, "platespergame"),
        Field("baron_per_game", strict_decimal, "baronpergame"),
        Field("baron_pct", percent, "baronpercent"),
        *_fields(strict_decimal, "cspm dpm wpm"),
        Field("vision_wards_pm", strict_decimal, "visionwardspm"),
        Field("wards_cleared_pm", strict_decimal, "wardsclearedpm"),
        Field("extras"),
    ],
    key=["team_name", "season", "split"],
    required=["name"],
)

MATCHES = StagingTable(
    "matches",
    fields=[
        *_fields(
            unchanged, "match_name tournament match_url team1 team2 winner loser score"
        ),
        *_fields(unchanged, "match_type patch"),
        Field("match_date", iso_date),
        Field("bo", strict_int),
        *_fields(unchanged, "game_urls extras"),
    ],
    key=["match_name", "tournament", "match_date"],
    required=["match_name"],
)

GAMES = StagingTable(
    "games",
    fields=[
        *_fields(unchanged, "team game_url result"),
        *_fields(strict_int, "kills towers dragons barons"),
        Field("gold", gold_amount),
        *_fields(flag, "first_blood first_tower"),
        *_fields(unchanged, "dragon_types bans picks extras"),
    ],
    key=["game_url", "team"],
    required=["game_url", "team"],
    head=2,
)

PLAYER_GAMES = StagingTable(
    "player_games",
    fields=[
        Field("game_url"),
        Field("game_number", strict_int),
        *_fields(unchanged, "player_name team team_side champion"),
        *_fields(strict_int, "kills deaths assists cs"),
        Field("extras"),
    ],
    key=["game_url", "game_number", "player_name", "team"],
    required=["game_url", "player_name", "team"],
    hidden=["team", "extras"],
    head=2,
    together=["game_url"],
)

CHAMP_ROLES = StagingTable(
    "champ_roles",
    fields=_fields(unchanged, "champion_name primary_role secondary_role"),
    key=["champion_name"],
    required=["champion_name", "primary_role"],
    empty_is_missing=False,
)

STAGING_TABLES = (
    TOURNAMENTS,
    PLAYERS,
    TEAMS,
    MATCHES,
    GAMES,
    PLAYER_GAMES,
    CHAMP_ROLES,
)
