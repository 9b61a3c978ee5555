"""Build input rows and compare results. All names, URLs and pages in the tests are synthetic."""

import json
import math
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.definitions import definition
from matchlake.sources.schemas import SCHEMAS

SITE = "https://stats.example"
# A Monday.
START = datetime(2026, 11, 2, tzinfo=timezone.utc)
_ids = count(1)


def arrow_table(name: str, table_rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(table_rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def read_table(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def game_url(game: int) -> str:
    return f"{SITE}/game/stats/{game}/page-game/"


def match_url(game: int) -> str:
    return f"{SITE}/game/stats/{game}/page-summary/"


def tournament(name="Cup", season="S16", region="NRD", **overrides) -> dict:
    return {"trname": name, "season": season, "region": region, **overrides}


def match(*games: int, **overrides) -> dict:
    return {
        "match_name": f"Match {games[0]}",
        "tournament": "Cup",
        "match_url": match_url(games[0]),
        "patch": "16.1",
        "match_date": "2026-03-01",
        "game_urls": str([game_url(game) for game in games]),
        **overrides,
    }


def team_row(
    game: int, team: str, result="WIN", picks=(), bans=(), **overrides
) -> dict:
    draft = {"picks": picks, "bans": bans}
    serialized = {
        name: value if isinstance(value, str) else str(list(value))
        for name, value in draft.items()
    }
    return {
        "game_url": game_url(game),
        "team": team,
        "result": result,
        **serialized,
        **overrides,
    }


def line(
    game: int, player: str, team="Owls", champion="Ka", kda=(1, 1, 1), **overrides
) -> dict:
    counts = {
        name: str(value) for name, value in zip(("kills", "deaths", "assists"), kda)
    }
    return {
        "game_url": game_url(game),
        "game_number": "1",
        "player_name": player,
        "team": team,
        "team_side": "blue",
        "champion": champion,
        **counts,
        **overrides,
    }


def role(champion: str, primary: str, secondary: str = "") -> dict:
    return {
        "champion_name": champion,
        "primary_role": primary,
        "secondary_role": secondary,
    }


def make_fetch(
    url: str, text: str | None, minute: float = 0, status: int | None = 200, **overrides
) -> dict:
    """Build a row for either page table, with an auto-incrementing ``fetch_id``."""
    fetched_at = START + timedelta(minutes=minute)
    metadata = {"fetch_id": next(_ids), "url": url, "fetched_at": fetched_at}
    return {**metadata, "http_status": status, "html": text, "body": text, **overrides}


def make_record(
    record_id: int, kind: str, payload: dict | str | None, minute: float = 0
) -> dict:
    return {
        "record_id": record_id,
        "record_kind": kind,
        "scraped_at": START + timedelta(minutes=minute),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            (0, "")
            if value is None
            else (1, f"{value + 0:.6g}") if isinstance(value, float) else (2, value)
        )
        for value in row
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_reference_sql(
    data_dir: Path | str, name: str, **relations: pa.Table
) -> pa.Table:
    """Run a SQL definition in DuckDB over the input tables, with ``relations`` as overrides."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        for relation, content in relations.items():
            connection.register(f"given_{relation}", content)
        overrides = {relation: f"FROM given_{relation}" for relation in relations}
        return connection.sql(definition(name, **overrides)).to_arrow_table()


def evaluate(
    spark, column_fn, values: list, data_type: pa.DataType | None = None
) -> list:
    """Apply a column function to each value. The input type defaults to string."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, data_type or pa.string())})
    )
    result: Column = column_fn(F.col("value"))
    return (
        df.coalesce(1)
        .select(result)
        .toArrow()
        .column(0)
        .to_pylist(maps_as_pydicts="strict")
    )


def reference_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    roots = {node: node for edge in edges for node in edge}
    while unconverged := [
        edge for edge in edges if len({roots[node] for node in edge}) > 1
    ]:
        for edge in unconverged:
            roots.update(dict.fromkeys(edge, min(roots[node] for node in edge)))
    return roots
