"""Connected components of the teammate graph and of the graph of player ids and names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.lake import Lake
from matchlake.models.facts import TEAM_GAME_KEY
from matchlake.models.relations import Relations
from matchlake.operators.components import connected_components
from matchlake.operators.joins import join_skewed, hint_no_broadcast
from matchlake.sources.scratch import materialize

# Target block size when splitting a lineup. Only malformed lineups need more than one block.
_PLAYERS_PER_BLOCK = 32


def _build_block_pairs(player_facts: DataFrame) -> DataFrame:
    """Return the distinct pairs of blocks, ``players`` and ``others``, that share a lineup.

    Lineups repeated across games are deduplicated, and oversized ones are spread over many tasks.
    """
    appearances = materialize(player_facts.select(*TEAM_GAME_KEY, "player_name"))
    block_counts = appearances.groupBy(*TEAM_GAME_KEY).agg(
        F.ceil(F.count("*") / _PLAYERS_PER_BLOCK).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("player_name"), "blocks").alias("block")
    blocks = materialize(
        join_skewed(appearances, hint_no_broadcast(block_counts), TEAM_GAME_KEY)
        .groupBy(*TEAM_GAME_KEY, "blocks", block_id)
        .agg(F.sort_array(F.collect_list("player_name")).alias("players"))
    )
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    other_blocks = blocks.select(
        *TEAM_GAME_KEY, "block", F.col("players").alias("others")
    )
    pairs = blocks.withColumn("block", all_block_ids).join(
        hint_no_broadcast(other_blocks), [*TEAM_GAME_KEY, "block"]
    )
    return pairs.select("players", "others").distinct()


def find_teammate_components(player_facts: DataFrame) -> DataFrame:
    """Return each player's connected component and number of direct teammates."""
    pairs = materialize(_build_block_pairs(player_facts))
    members = pairs.withColumn("player_name", F.explode("players"))
    teammate_counts = (
        members.select("player_name", F.explode("others").alias("teammate"))
        .groupBy("player_name")
        .agg((F.count_distinct("teammate") - 1).alias("teammates"))
    )
    # One edge to a block's first player yields the same components as edges to all its players.
    edges = members.select("player_name", F.get("others", 0).alias("anchor"))

    roots = connected_components(edges).toDF("player_name", "root")
    grouped = materialize(
        teammate_counts.join(hint_no_broadcast(roots), "player_name", "left").select(
            "player_name",
            F.coalesce("root", "player_name").alias("group_name"),
            "teammates",
        )
    )
    group_sizes = grouped.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return join_skewed(grouped, hint_no_broadcast(group_sizes), ["group_name"]).select(
        "player_name", "group_name", "group_size", "teammates"
    )


def teammate_groups(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group players into the connected components of the teammate graph."""
    return find_teammate_components(
        Relations(Lake(spark, data_dir, **options)).player_game_facts
    )


def find_identity_groups(players: DataFrame) -> DataFrame:
    """Assign each (id, name) pair to a connected component based on shared ids and names."""
    pairs = materialize(players.select("player_id", "player_name").dropna().distinct())
    min_ids = pairs.groupBy("player_name").agg(F.min("player_id").alias("first_id"))
    edges = join_skewed(pairs, min_ids, ["player_name"])
    roots = connected_components(edges.select("player_id", "first_id")).toDF(
        "player_id", "root"
    )
    grouped = edges.join(roots, "player_id", "left").withColumn(
        "group_id", F.coalesce("root", "player_id")
    )
    # Each name has exactly one pair with its lowest id, so those pairs count the distinct names.
    group_sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("player_id").alias("group_ids"),
        F.count_if(F.col("player_id") == F.col("first_id")).alias("group_names"),
    )
    has_one_id = F.col("group_ids") == 1
    has_one_name = F.col("group_names") == 1
    ambiguity_type = (
        F.when(has_one_id & has_one_name, "clear")
        .when(has_one_id, "renamed")
        .when(has_one_name, "shared")
        .otherwise("mixed")
    )
    return join_skewed(grouped, group_sizes, ["group_id"]).select(
        "player_id",
        "player_name",
        "group_id",
        "group_ids",
        "group_names",
        ambiguity_type.alias("tangle"),
    )


def player_identity_groups(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group player ids and names, flagging ambiguity caused by renames and shared names."""
    return find_identity_groups(Relations(Lake(spark, data_dir, **options)).players)
