"""Check jobs with a SQL definition against DuckDB, and run the other jobs on empty tables."""

import random

import pytest

from matchlake.definitions import has_definition
from matchlake.jobs import discover_jobs
from matchlake.sources.schemas import SCHEMAS
from tests.league import corrupt_rows
from tests.support import (
    assert_close,
    run_reference_sql,
    read_table,
    rows,
    write_tables,
)

JOBS = discover_jobs()
NETWORK_JOBS = {"fetch_site_pages"}


@pytest.fixture(scope="module")
def dirty_tables(test_data, tmp_path_factory) -> str:
    """Write the smallest sample dataset with extra malformed and duplicate rows in raw tables."""
    rng = random.Random(11)
    tables = {name: read_table(test_data / "sf0.001", name) for name in SCHEMAS}
    tables |= {
        name: corrupt_rows(rng, tables[name], 0.1)
        for name in tables
        if name.startswith("raw_")
    }
    return write_tables(tmp_path_factory.mktemp("dirty"), **tables)


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_sql_definition(spark, dirty_tables, name):
    expected = run_reference_sql(dirty_tables, name)
    actual = JOBS[name](spark, dirty_tables)
    assert expected.num_rows
    assert actual.columns == expected.column_names
    assert_close(rows(actual), rows(expected))


@pytest.mark.parametrize(
    ("name", "row_count"),
    {
        "publish_staging_views": 106,
        "warehouse_quality_tests": 9,
        "load_row_accounting": 7,
        "unreadable_cell_report": 69,
        "export_tournament_catalog": 0,
        "champion_patch_shifts": 0,
        "frequent_champion_sets": 0,
        "stream_match_upsert": 0,
        "stream_champion_totals": 0,
        "stream_player_results": 0,
        "stream_fetch_error_windows": 0,
        "stream_run_failure_alerts": 0,
    }.items(),
)
def test_jobs_return_zero_counts_for_empty_tables(spark, deliver, name, row_count):
    result = rows(JOBS[name](spark, deliver()))
    assert len(result) == row_count
    assert not any(value for row in result for value in row if type(value) is int)
