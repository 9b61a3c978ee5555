"""Tests comparing skew-resistant operators with plain Python on data dominated by a hot key."""

import random

import numpy as np
import pyarrow as pa
import pytest

from matchlake.operators.components import connected_components
from matchlake.operators.dedup import latest_per_key, nulls_last, min_row_per_key
from tests.support import reference_components, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_df(spark, column_names: str, table_rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*table_rows))), column_names.split())
    )


@pytest.fixture(scope="module")
def events():
    """Return sorted (group, time, flag) rows; the hot group's last True run spans several slices."""
    rng = random.Random(3)
    group_sizes = {"a": 1, "b": 30, "hot": 400, "z": 12}
    return [
        (group, time, time > 200 or rng.random() < 0.5)
        for group, size in group_sizes.items()
        for time in range(size)
    ]


def test_deduplication_keeps_whole_rows_regardless_of_input_order(spark):
    records = [
        (None, "b", 1),
        (None, "a", 9),
        ("k", None, 5),
        ("k", "a", 1),
        ("k", None, 4),
    ]
    for input_rows in (records, records[::-1]):
        df = make_df(spark, "key name size", input_rows)
        for head in (0, 1):
            assert rows(min_row_per_key(df, ["key"], head=head)) == [
                (None, "a", 9),
                ("k", None, 4),
            ]
        assert rows(min_row_per_key(df, ["key"], nulls_last("name")))[1] == (
            "k",
            "a",
            1,
        )
        assert rows(latest_per_key(df, ["key"], ["size"])) == [
            (None, "a", 9),
            ("k", None, 5),
        ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    expected = [
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    ]
    assert rows(
        connected_components(make_df(spark, "a b", edges + edges[:9]))
    ) == sorted(expected)
