"""The model dependency graph and the freshness checks for reusing materialized models."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.partitions import label_of_season, season_label
from matchlake.lake import Lake, compute_digest
from matchlake.models import context, drafts, facts, players, summaries
from matchlake.models.staging import PLAYER_GAMES, STAGING_TABLES, StagingTable
from matchlake.sources.stored_table import IdempotencyKey, StoredTable

STAGING_BY_NAME = {table.name: table for table in STAGING_TABLES}
ENRICHED = "player_games_enriched"
# Typed player rows that may contain duplicates, for models that deduplicate them anyway.
_PLAYER_GAME_VERSIONS = "player_game_versions"
# Metadata key under which a materialized table records its input versions.
_BUILT_FROM = "built_from"


@dataclass(frozen=True)
class Model:
    """A relation derived from upstream relations.

    Attributes:
        layer: the warehouse layer it is written to.
        build: called with the relations named in ``reads``, then the values of the ``settings``.
        seasons: the setting that lists which season partitions of the enriched table to read.
        order: the sort columns within each file; a leading minus means descending.
    """

    layer: str
    build: Callable[..., DataFrame]
    reads: Sequence[str]
    settings: Sequence[str] = ()
    seasons: str | None = None
    order: Sequence[str] = ()


MODELS = {
    "game_listings": Model(
        "intermediate", context.game_listings, ["matches", "tournaments"]
    ),
    ENRICHED: Model(
        "intermediate", context.enrich_player_games, ["player_games", "game_listings"]
    ),
    "player_champion_pools": Model(
        "intermediate",
        players.champion_pools,
        [ENRICHED, "games"],
        ["recent_seasons"],
        seasons="recent_seasons",
    ),
    "team_draft_tendencies": Model(
        "intermediate",
        drafts.draft_tendencies,
        ["games", _PLAYER_GAME_VERSIONS, "game_listings"],
        ["recent_seasons", "true_champion_names"],
    ),
    "current_rosters": Model(
        "intermediate",
        players.rosters,
        [ENRICHED],
        ["current_season"],
        seasons="current_season",
    ),
    "dim_player": Model(
        "dims",
        players.player_dimension,
        ["player_champion_pools", "champ_roles", "players"],
        ["numeric_season_order"],
        order=["player_name"],
    ),
    "player_season_stats": Model(
        "marts", summaries.player_seasons, ["players"], ["min_player_games"]
    ),
    "team_season_stats": Model(
        "marts",
        summaries.team_seasons,
        ["teams"],
        ["min_team_games", "single_splits_only"],
    ),
    "match_results": Model(
        "marts", summaries.results, ["matches"], ["decided_matches_only"]
    ),
    "game_stats": Model(
        "marts", summaries.games_with_match, ["games", "matches"], ["match_every_game"]
    ),
    "player_game_stats": Model("marts", summaries.player_lines, ["player_games"]),
    "draft_picks": Model("marts", drafts.pick_rows, ["games"], ["true_champion_names"]),
    "draft_bans": Model("marts", drafts.ban_rows, ["games"], ["true_champion_names"]),
    "champion_meta": Model(
        "marts",
        drafts.champion_rates,
        ["games", _PLAYER_GAME_VERSIONS, "game_listings"],
        ["true_champion_names", "merge_unknown_contexts"],
    ),
    "player_champion_stats": Model(
        "marts",
        players.champion_records,
        [ENRICHED, "games"],
        order=["player_name", "-games_played"],
    ),
    "player_bans_against": Model(
        "marts",
        players.bans_against,
        [_PLAYER_GAME_VERSIONS, "game_listings", "dim_player", "games", "champ_roles"],
        ["true_champion_names"],
        order=["player_name", "-times_banned"],
    ),
    "game_context": Model(
        "facts", context.single_game_context, ["matches", "tournaments"]
    ),
    "team_game_facts": Model(
        "facts", facts.team_facts, ["games", "player_games", "game_context"]
    ),
    "player_game_facts": Model(
        "facts", facts.player_facts, [_PLAYER_GAME_VERSIONS, "team_game_facts"]
    ),
    "draft_actions": Model("facts", drafts.action_rows, ["games", "champ_roles"]),
}


def get_model_dependencies(name: str) -> list[str]:
    """Return the staging tables and models that a model directly depends on."""
    return [
        PLAYER_GAMES.name if dep == _PLAYER_GAME_VERSIONS else dep
        for dep in MODELS[name].reads
    ]


class Relations:
    """Expose each staging table and model in a lake as a lazy DataFrame attribute.

    A staging table is read from the warehouse if it has been loaded, and is otherwise derived from
    its raw table on the fly. A model is read from the warehouse if its settings and its direct and
    transitive inputs are unchanged since it was materialized; otherwise it is recomputed. This
    avoids both stale reads and redundant computation.

    Lookups are cached per instance, so create a new one after the warehouse changes.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.settings = lake.settings
        self._versions: dict[str, str] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in STAGING_BY_NAME:
            df = self.staged(STAGING_BY_NAME[name])
        elif name in MODELS:
            df = (
                self.table(name).read()
                if self.is_current(name)
                else self._derived(name)
            )
        elif name == _PLAYER_GAME_VERSIONS and self.table(PLAYER_GAMES.name).exists():
            df = self.player_games
        elif name == _PLAYER_GAME_VERSIONS:
            df = PLAYER_GAMES.typed(self.lake.read(PLAYER_GAMES.raw_name))
        else:
            raise AttributeError(name)
        setattr(self, name, df)
        return df

    def staged(self, table: StagingTable) -> DataFrame:
        """Read a staging table as last loaded, or derive it from its raw table if never loaded."""
        stored_table = self.table(table.name)
        if stored_table.exists():
            return stored_table.read().select(*table.columns)
        return table.load(self.lake.read(table.raw_name), table.head)

    @staticmethod
    def layer(name: str) -> str:
        return "staging" if name in STAGING_BY_NAME else MODELS[name].layer

    def table(self, name: str) -> StoredTable:
        return self.lake.table(self.layer(name), name)

    def stamp(self, name: str, run_id: str = "") -> IdempotencyKey:
        """Return the idempotency key for a table built from the current inputs and settings."""
        return IdempotencyKey(
            _BUILT_FROM,
            self._input_versions(name) | {"run": run_id or uuid.uuid4().hex},
        )

    def changed_inputs(self, name: str) -> set[str]:
        """Return the direct inputs, including ``settings``, that changed since the last build."""
        built_from = self.table(name).last_batch(_BUILT_FROM) or {}
        return {
            input_name
            for input_name, _ in self._input_versions(name).items() - built_from.items()
        }

    def is_current(self, name: str) -> bool:
        return self.table(name).exists() and not self.changed_inputs(name)

    def store(self, name: str, run_id: str = "") -> DataFrame:
        """Rebuild and overwrite a staging table or model, log the row count, and read it back."""
        table, model = self.table(name), MODELS.get(name)
        with self.lake.log.run(f"{self.layer(name)}.{name}") as log_entry:
            # Capture versions first, so an input that changes mid-build leaves the table stale.
            idempotency_key = self.stamp(name, run_id)
            df = self._derived(name)
            if model and model.order:
                sort_columns = (
                    F.desc(spec[1:]) if spec[0] == "-" else spec for spec in model.order
                )
                df = df.sortWithinPartitions(*sort_columns)
            partition_expr = season_label(F.col("season")) if name == ENRICHED else None
            log_entry.records = table.replace(df, partition_expr, idempotency_key)
        return table.read()

    def _derived(self, name: str) -> DataFrame:
        if name in STAGING_BY_NAME:
            return STAGING_BY_NAME[name].load(
                self.lake.read(STAGING_BY_NAME[name].raw_name)
            )
        model = MODELS[name]
        inputs = [self._input(dep, model.seasons) for dep in model.reads]
        return model.build(
            *inputs, *(getattr(self.settings, setting) for setting in model.settings)
        )

    def _input(self, name: str, season_setting: str | None) -> DataFrame:
        if name == ENRICHED and season_setting and self.is_current(name):
            seasons = getattr(self.settings, season_setting)
            seasons = [seasons] if isinstance(seasons, str) else seasons
            return self.table(name).read(
                [label_of_season(season) for season in seasons]
            )
        return getattr(self, name)

    def _input_versions(self, name: str) -> dict[str, str]:
        if name in STAGING_BY_NAME:
            return {
                STAGING_BY_NAME[name].raw_name: self.lake.version(
                    STAGING_BY_NAME[name].raw_name
                )
            }
        settings_digest = compute_digest(
            *(getattr(self.settings, setting) for setting in MODELS[name].settings)
        )
        return {dep: self._version(dep) for dep in get_model_dependencies(name)} | {
            "settings": settings_digest
        }

    def _version(self, name: str) -> str:
        if name not in self._versions:
            if name in STAGING_BY_NAME and (table := self.table(name)).exists():
                # Include the folders, as a dropped and recreated table can reach the same version.
                self._versions[name] = compute_digest(table.version(), table.folders())
            else:
                self._versions[name] = compute_digest(self._input_versions(name))
        return self._versions[name]
