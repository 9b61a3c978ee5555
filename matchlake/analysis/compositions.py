"""Champion combinations: synergy pairs, counter pairs and frequent team compositions.

Combinations are generated by exploding each row's short pick arrays and are partially aggregated
before the shuffle. No self-join is needed to form them.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.measures import win_record_aggs
from matchlake.lake import Lake
from matchlake.models.drafts import drafted_champions, team_drafts
from matchlake.models.facts import decided_games
from matchlake.models.relations import Relations
from matchlake.operators.joins import join_skewed
from matchlake.sources.scratch import materialize, materialize_and_count

# A frequent itemset must appear in at least _MIN_DRAFTS drafts and in at least
# 1 / _MIN_SUPPORT_DIVISOR of all drafts.
_MIN_DRAFTS = 3
_MIN_SUPPORT_DIVISOR = 2_000


def _slice_after(array_col: str, index_col: str) -> Column:
    """Return the array elements after the given zero-based index."""
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def compute_synergy_pairs(games: DataFrame) -> DataFrame:
    """Compute draft count, wins and lift for each pair of champions picked by the same team."""
    drafts, total = materialize_and_count(team_drafts(games))
    pick_counts = (
        drafts.select(F.explode("champions").alias("champion"))
        .groupBy("champion")
        .count()
    )
    return (
        drafts.select("*", F.posexplode("champions").alias("index", "champion_a"))
        .withColumn("champion_b", F.explode(_slice_after("champions", "index")))
        .groupBy("champion_a", "champion_b")
        .agg(*win_record_aggs("drafts"))
        .join(pick_counts.toDF("champion_a", "drafts_a"), "champion_a")
        .join(pick_counts.toDF("champion_b", "drafts_b"), "champion_b")
        .select(
            "champion_a",
            "champion_b",
            "drafts",
            "wins",
            "win_rate",
            (F.col("drafts") / F.col("drafts_a") * total / F.col("drafts_b")).alias(
                "lift"
            ),
        )
    )


def champion_synergy_pairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute co-occurrence counts, lift and win rates for champions picked together."""
    return compute_synergy_pairs(Relations(Lake(spark, data_dir, **options)).games)


def compute_counter_pairs(games: DataFrame, champ_roles: DataFrame) -> DataFrame:
    """Compute games, wins and mean gold difference for each champion matchup.

    Matchups are aggregated from the winner's perspective only, then mirrored for the loser.
    """
    picks = drafted_champions(F.col("picks")).alias("champions")
    gold_diff = F.col("winner.gold").cast("bigint") - F.col("loser.gold")
    winner_matchups = (
        decided_games(games, picks, "gold")
        .select(
            F.explode("winner.champions").alias("victor"),
            "loser.champions",
            gold_diff.alias("lead"),
        )
        .select("victor", F.explode("champions").alias("beaten"), "lead")
        .groupBy("victor", "beaten")
        .agg(
            F.count("*").alias("games"),
            F.sum("lead").alias("lead"),
            F.count("lead").alias("leads"),
        )
    )
    perspectives = [
        F.struct(
            F.col(own).alias("champion"),
            F.col(enemy).alias("enemy_champion"),
            (F.col("games") * won).alias("wins"),
            (F.col("lead") * sign).alias("lead"),
        )
        for own, enemy, won, sign in (
            ("victor", "beaten", 1, 1),
            ("beaten", "victor", 0, -1),
        )
    ]
    roles = champ_roles.select("champion_name", "primary_role")
    return (
        winner_matchups.select(F.inline(F.array(*perspectives)), "games", "leads")
        .groupBy("champion", "enemy_champion")
        .agg(*(F.sum(name).alias(name) for name in ("games", "wins", "lead", "leads")))
        .join(roles.toDF("champion", "role"), "champion", "left")
        .join(roles.toDF("enemy_champion", "enemy_role"), "enemy_champion", "left")
        .select(
            "champion",
            "enemy_champion",
            "games",
            "wins",
            (F.col("wins") / F.col("games")).alias("win_rate"),
            F.try_divide("lead", "leads").alias("avg_gold_diff"),
            (F.col("role") == F.col("enemy_role")).eqNullSafe(True).alias("same_role"),
        )
    )


def champion_counter_pairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute matchup statistics for each champion against each opposing champion."""
    relations = Relations(Lake(spark, data_dir, **options))
    return compute_counter_pairs(relations.games, relations.champ_roles)


def mine_frequent_itemsets(games: DataFrame) -> DataFrame:
    """Find frequent itemsets of two or more champions, with their draft and win counts.

    Uses Apriori (Agrawal and Srikant, 1994): starting from single champions, each pass extends
    only the frequent itemsets by one champion. The cost of an oversized pick list therefore depends
    on its frequent subsets, and infrequent champions are pruned before any pair is generated.
    """
    drafts, total = materialize_and_count(
        team_drafts(games).withColumn("draft", F.monotonically_increasing_id())
    )
    min_support = max(_MIN_DRAFTS, math.ceil(total / _MIN_SUPPORT_DIVISOR))

    # An occurrence is an itemset in one draft, stored as a prefix ("stem") and its last champion.
    empty_prefix = F.array().cast("array<string>").alias("stem")
    occurrences = drafts.select(
        "draft", "win", empty_prefix, F.explode("champions").alias("last")
    )
    levels = []
    while True:
        frequent_itemsets, num_frequent = materialize_and_count(
            occurrences.groupBy("stem", "last")
            .agg(F.count("*").alias("drafts"), F.count_if("win").alias("wins"))
            .where(F.col("drafts") >= min_support)
        )
        levels.append(frequent_itemsets)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if num_frequent <= len(levels):
            break
        # Two frequent itemsets with the same prefix form a candidate of the next size.
        prefix_groups = materialize(
            join_skewed(occurrences, frequent_itemsets, ["stem", "last"], "semi")
            .groupBy("draft", "win", "stem")
            .agg(F.sort_array(F.collect_list("last")).alias("ends"))
            .where(F.size("ends") > 1)
        )
        occurrences = prefix_groups.select(
            "*", F.posexplode("ends").alias("index", "end")
        ).select(
            "draft",
            "win",
            F.array_append("stem", F.col("end")).alias("stem"),
            F.explode(_slice_after("ends", "index")).alias("last"),
        )

    itemsets = reduce(DataFrame.union, levels).where(F.size("stem") > 0)
    return itemsets.withColumn("members", F.array_append("stem", F.col("last"))).select(
        F.array_join("members", " + ").alias("champions"),
        F.size("members").alias("set_size"),
        "drafts",
        "wins",
    )


def frequent_champion_sets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find frequently drafted team compositions of two or more champions."""
    return mine_frequent_itemsets(Relations(Lake(spark, data_dir, **options)).games)
