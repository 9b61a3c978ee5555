"""Tests that materialized models are reused while up to date and recomputed when stale."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from matchlake import Lake, Settings
from matchlake.models.relations import Relations
from matchlake.plans.builds import team_game_facts
from matchlake.plans.loads import load_games
from tests.support import rows, team_row
from tests.test_refresh import TABLES


def count_scans_and_shuffles(df, capsys) -> Counter:
    """Count the plan's scans per warehouse table, plus its shuffles under the ``shuffles`` key."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    tables = re.findall(r"^Location: .*?/(\w+)/data/", plan, re.MULTILINE)
    return Counter(tables + ["shuffles"] * plan.count("hashpartitioning"))


def with_settings(lake: Lake, **settings) -> Lake:
    return Lake(lake.spark, lake.data_dir, lake.warehouse_dir, Settings(**settings))


def test_materialized_fact_table_is_reused_until_input_changes(
    spark, deliver, warehouse
):
    data_dir = deliver(**TABLES)
    team_game_facts(spark, data_dir, warehouse_dir=warehouse)
    facts_df = Relations(Lake(spark, data_dir, warehouse)).team_game_facts
    assert all("/facts/team_game_facts/" in file for file in facts_df.inputFiles())

    deliver(
        **TABLES | {"raw_games": [team_row(2, "Elks"), team_row(2, "Owls", "LOSS")]}
    )
    for _ in ("derived from the raw table", "then from the loaded one"):
        facts_df = Relations(Lake(spark, data_dir, warehouse)).team_game_facts
        assert rows(facts_df, "team") == [("Elks",), ("Owls",)]
        load_games(spark, data_dir, warehouse_dir=warehouse)
