"""Uniqueness, completeness, accepted-value and relationship rules for the staging tables."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.domain import SIDES, TEAM_SIZE
from matchlake.functions.measures import is_win
from matchlake.lake import Lake
from matchlake.models import staging
from matchlake.models.facts import TEAM_GAME_KEY
from matchlake.models.relations import Relations
from matchlake.operators.joins import join_skewed, hint_no_broadcast
from matchlake.sources.scratch import materialize


class RuleSet(NamedTuple):
    """Named conditions that each row of ``units`` must meet. A null result counts as a failure."""

    units: DataFrame
    key: Sequence[str]
    rules: dict[str, Column]

    def outcomes(self) -> DataFrame:
        """Return one row per record and rule, with the key as JSON on failure, otherwise null."""
        key_json = F.to_json(F.struct(*self.key), {"ignoreNullFields": "false"})
        rule_results = [
            F.struct(
                F.lit(name).alias("test_name"),
                F.when(~condition.eqNullSafe(True), key_json).alias("failing_key"),
            )
            for name, condition in self.rules.items()
        ]
        return self.units.select(F.inline(F.array(*rule_results)))


def _flag_matching_keys(df: DataFrame, unique_keys: DataFrame, flag: str) -> DataFrame:
    return join_skewed(
        df, unique_keys.withColumn(flag, F.lit(True)), unique_keys.columns, "left"
    )


def staging_rules(relations: Relations) -> list[RuleSet]:
    """Build the staging rules, grouped by grain so that each input is computed once."""
    row_count = F.col("count")
    tournament_counts = relations.tournaments.groupBy("tournament_name").count()
    matches = _flag_matching_keys(
        relations.matches,
        tournament_counts.select(F.col("tournament_name").alias("tournament")),
        "has_tournament",
    )
    games = relations.games.groupBy("game_url").agg(
        F.count("*").alias("count"),
        F.count_if(is_win(F.col("result"))).alias("winners"),
    )
    lineups = relations.player_games.groupBy(*TEAM_GAME_KEY).count()
    champions = relations.champ_roles.select(F.col("champion_name").alias("champion"))
    player_games = _flag_matching_keys(
        relations.player_games,
        hint_no_broadcast(relations.games.select(*TEAM_GAME_KEY)),
        "has_game",
    )
    player_games = _flag_matching_keys(player_games, champions, "has_role")
    return [
        RuleSet(
            tournament_counts,
            ["tournament_name"],
            {"tournament_name_unique": row_count == 1},
        ),
        RuleSet(
            matches,
            staging.MATCHES.key,
            {
                "match_date_filled": F.col("match_date").isNotNull(),
                "match_has_tournament": F.col("has_tournament"),
            },
        ),
        RuleSet(
            games,
            ["game_url"],
            {
                "game_two_teams": row_count == 2,
                "game_one_winner": F.col("winners") == 1,
            },
        ),
        RuleSet(lineups, TEAM_GAME_KEY, {"team_five_players": row_count == TEAM_SIZE}),
        RuleSet(
            player_games,
            staging.PLAYER_GAMES.key,
            {
                "player_has_game": F.col("has_game"),
                "side_accepted": F.col("team_side").isin(*SIDES),
                "champion_has_role": F.col("has_role"),
            },
        ),
    ]


def warehouse_quality_tests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate the staging tables, store the failing keys and return a summary for each rule."""
    lake = Lake(spark, data_dir, **options)
    rule_sets = staging_rules(Relations(lake))
    outcomes = reduce(DataFrame.union, (rule_set.outcomes() for rule_set in rule_sets))
    # Partial aggregation collapses each rule's passing records into one row before the shuffle.
    counts = materialize(outcomes.groupBy("test_name", "failing_key").count())
    lake.store(
        "quality", "failing_keys", counts.dropna(subset="failing_key").drop("count")
    )

    rule_names = [name for rule_set in rule_sets for name in rule_set.rules]
    zero_counts = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(rule_names)), F.lit(None).cast("string"), F.lit(0)
    )
    return (
        counts.union(zero_counts)
        .groupBy("test_name")
        .agg(F.sum("count").alias("checked"), F.count("failing_key").alias("failed"))
        .withColumn("passed", F.col("failed") == 0)
    )
