from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matchlake import Lake
from matchlake.operators.parallel import run_concurrently
from matchlake.sources.files import Location
from matchlake.sources.scratch import materialize, create_scratch_dir, scratch_scope
from matchlake.sources.stored_table import IdempotencyKey, StoredTable
from tests.support import read_table, role, rows


@pytest.fixture
def table(spark, warehouse):
    return StoredTable(spark, f"{warehouse}/numbers")


def parity():
    return F.when(F.col("id") % 2 == 0, "even").otherwise("odd")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    assert table.replace(spark.range(2)) == 2
    snapshot_df = table.read()
    assert table.replace(snapshot_df.select((F.col("id") + 5).alias("id"))) == 2
    assert rows(snapshot_df) == [(0,), (1,)]
    assert rows(table.read()) == [(5,), (6,)]


def test_only_fully_superseded_folders_are_obsolete(spark, table, stopped_at):
    table.replace(spark.range(2))
    first_version_folders = table.folders()
    table.replace(spark.range(4), parity())
    table.replace_partitions(spark.range(1), parity(), ["even"])
    # An interrupted write is indistinguishable from one that is still in progress.
    with stopped_at("numbers"):
        table.append(spark.range(1), parity())
    assert table.obsolete_folders() == first_version_folders


def test_failed_write_leaves_table_unchanged(spark, table, stopped_at):
    table.replace(spark.range(1))
    with stopped_at("numbers"):
        table.replace(spark.range(9))
    assert rows(table.read()) == [(0,)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", F.lit("new")))
    assert rows(table.read()) == [(0, None), (1, "new")]
    assert rows(table.read_since(1)) == [(1, "new")]
    with pytest.raises(TypeError, match="note"):
        table.append(spark.range(1).toDF("note"))


def test_append_skips_duplicate_idempotency_keys(spark, table):
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 5):
        table.append(
            spark.range(batch_id, batch_id + 1), stamp=IdempotencyKey("feed", batch_id)
        )
        assert table.version() == batch_id + 1
    assert rows(table.read()) == [(number,) for number in range(6)]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    table.replace(spark.range(4), parity())
    odd_folders = table.folders(["odd"])
    table.replace_partitions(spark.range(8, 9), parity(), ["even"])
    assert rows(table.read()) == [(1,), (3,), (8,)]
    table.replace_partitions(spark.range(0), parity(), ["even"])
    assert table.folders() == odd_folders
    assert rows(table.read(["even"])) == []


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_add_missing_writes_to_warehouse_without_modifying_input(
    spark, deliver, warehouse
):
    lake = Lake(spark, deliver(raw_champ_roles=[role("Ka", "MID")]), warehouse)
    combined_df = lake.read("raw_champ_roles").union(
        spark.sql("SELECT 'Zu', 'TOP', ''")
    )
    assert [lake.add_missing("raw_champ_roles", combined_df) for _ in range(2)] == [
        1,
        0,
    ]
    assert rows(lake.read("raw_champ_roles")) == [("Ka", "MID", ""), ("Zu", "TOP", "")]
    assert read_table(lake.data_dir, "raw_champ_roles") == [role("Ka", "MID")]


def test_each_run_is_logged_once_with_its_final_status(spark, deliver):
    log = Lake(spark, deliver()).log
    with log.run("good") as run:
        run.records = 3
    with log.run("patchy") as run:
        run.warning = "2 pages failed"
    with pytest.raises(ValueError), log.run("bad"):
        raise ValueError("first line\nsecond line")
    assert rows(log.read().drop("run_timestamp")) == [
        ("bad", "FAILED", "", "ValueError: first line\nsecond line"),
        ("good", "SUCCESS", "3", ""),
        ("patchy", "PARTIAL_FAILURE", "0", "2 pages failed"),
    ]


def test_materialized_results_are_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(5).select(F.expr("uuid()").alias("drawn"))
    )
    assert rows(materialized_df) == rows(materialized_df.repartition(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    materialized_dfs = [materialize(spark.range(1))]
    with scratch_scope(spark):
        materialized_dfs += run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert rows(materialized_dfs[1]) == [(0,)]
    materialized_dfs.append(materialize(spark.range(1)))
    files = [Location(spark, df.inputFiles()[0]) for df in materialized_dfs]
    assert [file.exists() for file in files] == [True, False, True]


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
