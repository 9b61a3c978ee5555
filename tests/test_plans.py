"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from matchlake import Lake
from matchlake.__main__ import main
from matchlake.analysis.teams import compute_head_to_head
from matchlake.ml.ratings import update_quarterly_ratings
from matchlake.models.drafts import champion_rates
from matchlake.models.relations import Relations
from matchlake.operators.joins import join_skewed


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def relations(spark, test_data):
    return Relations(Lake(spark, test_data / "sf0.001"))


def get_scanned_columns(plan: str) -> dict[str, set[str]]:
    """Return the columns read from each input table."""
    columns_by_table = {}
    for table, read_schema in re.findall(
        r"/(\w+)\.parquet\].*?ReadSchema: struct<(.*?)>\n", plan, re.DOTALL
    ):
        columns_by_table.setdefault(table, set()).update(
            re.findall(r"(\w+):", read_schema)
        )
    return columns_by_table


@pytest.mark.parametrize(
    "model",
    [
        "player_champion_stats",
        "team_draft_tendencies",
        "champion_meta",
        "game_stats",
        "player_bans_against",
        "player_game_facts",
    ],
)
def test_models_use_equi_joins_without_python_udfs_or_single_partition(
    relations, plan_of, model
):
    plan = plan_of(getattr(relations, model))
    assert "SortMergeJoin" in plan
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|SinglePartition", plan)


def test_loads_push_down_filters_and_deduplicate_with_one_shuffle(relations, plan_of):
    plan = plan_of(relations.player_games)
    assert "Not(EqualTo(game_url,))" in plan
    assert plan.count("hashpartitioning") == 1
    # There are too many player-game rows to sort in the scan task, so the shuffle comes first.
    assert (
        plan.index("hashpartitioning")
        < plan.index(") Sort")
        < plan.index("partial_min")
    )
    plan = plan_of(relations.games)
    assert plan.count("hashpartitioning") == 1
    assert plan.index("partial_min") < plan.index("hashpartitioning")


def test_unused_fact_table_joins_are_eliminated(relations, plan_of):
    assert get_scanned_columns(
        plan_of(compute_head_to_head(relations.team_game_facts))
    ).keys() == {"raw_games", "raw_matches"}


def test_unused_columns_are_pruned_through_deduplication(relations, plan_of):
    results_df = relations.team_game_facts.select("team", "opponent", "win")
    assert get_scanned_columns(plan_of(results_df)) == {
        "raw_games": {"game_url", "team", "result", "kills"}
    }
    assert get_scanned_columns(plan_of(relations.dim_player))["raw_players"] == {
        "name",
        "link",
        "country",
        "season",
        "split",
    }


def test_cli_lists_and_runs_jobs(spark, test_data, tmp_path, warehouse, capsys):
    main(["list"])
    assert re.search(
        r"^champion_meta +Store pick, ban", capsys.readouterr().out, re.MULTILINE
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("min_team_games = 1_000_000")
    data_dir = str(test_data / "sf0.001")
    main(
        [
            "run",
            "load_teams",
            "team_season_stats",
            "--data",
            data_dir,
            "--warehouse",
            warehouse,
            "--settings",
            str(settings_path),
        ]
    )
    lake = Lake(spark, data_dir, warehouse)
    assert lake.table("staging", "teams").read().count() > 0
    assert lake.table("marts", "team_season_stats").read().count() == 0


@pytest.fixture
def eager_splitting(configure):
    """Lower the AQE thresholds so a few thousand rows on one key count as skew."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    spark, eager_splitting, plan_of
):
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id < 90000, 0, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    plans = []
    for joined_df in (
        skewed_df.join(counts_df, ["key"]),
        join_skewed(skewed_df, counts_df, ["key"]),
    ):
        assert joined_df.toArrow().num_rows == 100_000
        plans.append(plan_of(joined_df))
    assert ["skew=true" in plan for plan in plans] == [False, True]


def test_champion_rates_use_skew_join_for_hot_game_key(spark, eager_splitting, plan_of):
    ids_df = spark.range(0, 50_000, 1, 8)
    games_df = ids_df.selectExpr(
        "string(if(id < 45000, 0, id)) game_url",
        "md5(string(id)) result",
        "'Ka' picks",
        "'' bans",
    )
    listings_df = ids_df.selectExpr(
        "string(id) game_url", "'S16' season", "'N' region", "'1' patch"
    )
    rates_df = champion_rates(games_df, listings_df, listings_df)
    assert rates_df.collect()[0]["games_picked"] == 50_000
    assert "skew=true" in plan_of(rates_df)


def test_elo_update_uses_skew_join_for_hot_team_key(spark, eager_splitting, plan_of):
    ids_df = spark.range(0, 50_000, 1, 8)
    quarter_exprs = ["current_date() quarter_start", "1L games", "1L wins"]
    pairings_df = ids_df.selectExpr(
        "if(id < 45000, 0, id) team", "id + 1 opponent", *quarter_exprs
    )
    history_expr = f"array(struct({', '.join(quarter_exprs)}, 0D rating)) history"
    ratings_df = update_quarterly_ratings(
        ids_df.selectExpr("id team", "1500D rating", history_expr), pairings_df
    )
    assert len(ratings_df.collect()) == 5_001
    assert "skew=true" in plan_of(ratings_df)
