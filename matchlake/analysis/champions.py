"""Champion draft and performance statistics, over time and overall."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.cells import null_if_missing, is_full_match
from matchlake.lake import Lake
from matchlake.models.drafts import (
    META_CONTEXT,
    draft_count_aggregates,
    draft_entries,
    drafted_champions,
)
from matchlake.models.relations import Relations
from matchlake.operators.joins import join_null_safe, hint_no_broadcast
from matchlake.operators.sequences import numbered
from matchlake.sources.scratch import materialize

# Grains of the season/region/patch rollup, indexed by the number of rolled-up dimensions.
_GRAINS = ["patch", "region", "season", "all"]
# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_PLAYER_STAT_COLUMNS = ["kills", "deaths", "assists", "cs"]


def _aggregate_by_grain(
    rows: DataFrame, fixed_keys: list[str], *sum_cols: str
) -> DataFrame:
    grouping_sets = [
        [*fixed_keys, *META_CONTEXT[:depth]] for depth in range(len(META_CONTEXT) + 1)
    ]
    grain = F.get(F.lit(_GRAINS), F.bit_count(F.grouping_id()))
    return rows.groupingSets(grouping_sets, *META_CONTEXT, *fixed_keys).agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in sum_cols)
    )


def build_meta_rollup(games: DataFrame, context: DataFrame) -> DataFrame:
    """Aggregate picks, bans and wins per champion by patch, region, season and overall.

    Only the finest grain is computed from the games; coarser grains roll up those counts.
    """
    enriched = games.join(context.select("game_url", *META_CONTEXT), "game_url", "left")
    totals = enriched.groupBy(*META_CONTEXT).agg(
        F.count_distinct("game_url").alias("total_games")
    )
    counts = (
        draft_entries(enriched)
        .groupBy(*META_CONTEXT, "champion")
        .agg(*draft_count_aggregates())
    )
    return join_null_safe(
        _aggregate_by_grain(counts, ["champion"], "picks", "bans", "wins"),
        _aggregate_by_grain(totals, [], "total_games"),
        ["grain", *META_CONTEXT],
    ).select(
        "grain",
        *META_CONTEXT,
        "champion",
        "total_games",
        "picks",
        "bans",
        "wins",
        ((F.col("picks") + F.col("bans")) / F.col("total_games")).alias(
            "presence_rate"
        ),
        F.try_divide("wins", "picks").alias("win_rate"),
    )


def champion_meta_rollup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute champion presence and win rates at four grains for dashboards."""
    relations = Relations(Lake(spark, data_dir, **options))
    return build_meta_rollup(relations.games, relations.game_context)


def compute_patch_shifts(games: DataFrame, context: DataFrame) -> DataFrame:
    """Compute each champion's presence rate per patch and its change from the previous patch."""
    patches = context.where(is_full_match(F.col("patch"), r"[0-9]{1,9}\.[0-9]{1,9}"))
    draft_arrays = (
        F.coalesce(drafted_champions(F.col(name)), F.array())
        for name in ("picks", "bans")
    )
    # Deduplicate champions within each game to avoid a distinct count over games.
    per_game = (
        games.join(hint_no_broadcast(patches), "game_url")
        .select("game_url", "patch", F.concat(*draft_arrays).alias("champions"))
        .groupBy("game_url", "patch")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("champions"))).alias("champions")
        )
        .where(F.size("champions") > 0)
    )
    # Append a null sentinel champion, whose count is the total number of games in the patch.
    champion = F.explode(F.array_append("champions", F.lit(None).cast("string")))
    counts = materialize(
        per_game.select("patch", champion.alias("champion"))
        .groupBy("patch", "champion")
        .agg(F.count("*").alias("games"))
    )
    champion_counts = counts.dropna(subset="champion")
    totals = counts.where(F.col("champion").isNull()).select(
        "patch", F.col("games").alias("total")
    )
    ordered_patches = numbered(
        totals, [], [F.split("patch", r"\.").cast("array<int>"), "patch"]
    )

    all_positions = F.sequence(F.lit(1), totals.agg(F.count("*")).scalar())
    presence = F.coalesce("games", F.lit(0)) / F.col("total")
    patch_window = Window.partitionBy("champion").orderBy("position")
    return (
        champion_counts.select("champion")
        .distinct()
        .withColumn("positions", all_positions)
        .select("champion", F.explode("positions").alias("position"))
        .join(ordered_patches, "position")
        .join(champion_counts, ["patch", "champion"], "left")
        .select(
            "patch",
            "champion",
            presence.alias("presence"),
            F.lag("patch").over(patch_window).alias("previous_patch"),
            (presence - F.lag(presence).over(patch_window)).alias("presence_change"),
        )
    )


def champion_patch_shifts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the patch-over-patch change in each champion's draft presence."""
    relations = Relations(Lake(spark, data_dir, **options))
    return compute_patch_shifts(relations.games, relations.game_context)


def estimate_player_and_team_counts(player_facts: DataFrame) -> DataFrame:
    """Count games and estimate distinct players and teams per champion, by season and overall.

    HyperLogLog sketches are built once per season and merged for the all-time estimates.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)

    return (
        player_facts.dropna(subset="champion")
        .groupBy("champion", "season")
        .agg(
            F.count("*").alias("games"),
            F.hll_sketch_agg("player_name", _SKETCH_PRECISION).alias("players"),
            F.hll_sketch_agg("team", _SKETCH_PRECISION).alias("teams"),
        )
        .groupingSets([["champion", "season"], ["champion"]], "champion", "season")
        .agg(
            F.when(F.grouping("season") == 0, "season").otherwise("all").alias("grain"),
            F.sum("games").alias("games"),
            estimate_distinct("players"),
            estimate_distinct("teams"),
        )
        .select("champion", "grain", "season", "games", "players", "teams")
    )


def approx_champion_player_counts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate how many players and teams used each champion, per season and over all time."""
    return estimate_player_and_team_counts(
        Relations(Lake(spark, data_dir, **options)).player_game_facts
    )


def compute_stat_quantiles(player_games: DataFrame) -> DataFrame:
    """Compute approximate percentiles of kills, deaths, assists and creep score per champion."""
    probabilities = list(_QUANTILES.values())
    summary_aggs = [
        F.struct(
            F.count(stat).alias("value_count"),
            F.percentile_approx(stat, probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        ).alias(stat)
        for stat in _PLAYER_STAT_COLUMNS
    ]
    return (
        player_games.where(null_if_missing(F.col("champion")).isNotNull())
        .groupBy("champion")
        .agg(*summary_aggs)
        .unpivot("champion", _PLAYER_STAT_COLUMNS, "stat", "summary")
        .where(F.col("summary.value_count") > 0)
        .select(
            "champion",
            "stat",
            "summary.value_count",
            *(
                F.get("summary.values", index).alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate benchmark percentiles of kills, deaths, assists and creep score per champion."""
    return compute_stat_quantiles(
        Relations(Lake(spark, data_dir, **options)).player_games
    )
