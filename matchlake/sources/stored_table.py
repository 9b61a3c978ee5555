"""Versioned, file-based tables that support overwrites and appends with concurrent readers.

Spark's built-in overwrite deletes a table before writing the new data. Here each write goes to a
new directory and is then committed by a small, numbered manifest that lists the table's data
directories. An interrupted run leaves the previous version intact. Files are never deleted. Each
table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.sources.files import Location


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its read and write options."""

    name: str = "parquet"
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


class IdempotencyKey(NamedTuple):
    """Identifies a writer's batch so that retrying a committed write after a restart is a no-op."""

    writer: str
    batch: int | str | dict[str, str]


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).where(F.lit(False))


def rebalance_by_partition(rows: DataFrame, partition: Column) -> DataFrame:
    """Shuffle rows by partition value to avoid every task writing a file to every partition.

    Small partitions are coalesced into one task and large ones are split across several.
    """
    partition_col = _unique_partition_column(rows)
    return (
        rows.withColumn(partition_col, partition)
        .hint("rebalance", partition_col)
        .drop(partition_col)
    )


class StoredTable:
    """A versioned, file-based table. Writes return the number of rows written.

    ``partition`` is an expression for each row's partition value, or label (see
    ``functions.partitions``). Rows with the same label share a directory and can be read or
    overwritten independently of other partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat | None = None
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.file_format = file_format or FileFormat()
        self._pointers = self.root / "versions"

    def version(self) -> int:
        """Return the latest version, using binary search because streams commit many versions."""
        latest, step = 0, 1
        while self._pointer(step).exists():
            latest, step = step, step * 2
        step = latest // 2
        while step:
            latest += step if self._pointer(latest + step).exists() else 0
            step //= 2
        return latest

    def exists(self) -> bool:
        return self._pointer(1).exists()

    def has(self, stamp: IdempotencyKey | None) -> bool:
        """Return whether the idempotency key matches its writer's last committed batch."""
        return stamp is not None and self.last_batch(stamp.writer) == stamp.batch

    def last_batch(self, writer: str) -> int | str | dict[str, str] | None:
        """Return the identifier of the writer's last committed batch, if any."""
        return self._state()["stamps"].get(writer)

    def labels(self) -> set[str | None]:
        """Return the labels of non-empty partitions; ``None`` represents unpartitioned rows."""
        return set(self._state()["folders"].values())

    def folders(self, labels: Collection[str] | None = None) -> list[str]:
        """Return the current version's data paths, for use by external readers."""
        return self._paths(self._state(), labels)

    def obsolete_folders(self) -> list[str]:
        """List directories from earlier or failed writes that the current version does not use.

        They are safe to delete once nothing is reading an earlier version.
        """
        state = self._state()
        data_dir = self.root / "data"
        referenced = {folder.split("/")[1] for folder in state["folders"]}
        candidates = (
            name
            for name in data_dir.names()
            if int(name.split("-")[0]) <= state["version"]
        )
        return [
            f"{data_dir.path}/{name}" for name in candidates if name not in referenced
        ]

    def read(
        self, labels: Collection[str] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the current or ``as_of`` version, optionally limited to the given partitions.

        The result is a snapshot and is unaffected by later writes.
        """
        state = self._state(as_of)
        return self._load(state, self._paths(state, labels))

    def read_since(self, version: int, as_of: int | None = None) -> DataFrame:
        """Read the directories of the current or ``as_of`` version added after ``version``."""
        state = self._state(as_of)
        old_paths = set(self._paths(self._state(version), None))
        return self._load(
            state, [path for path in self._paths(state, None) if path not in old_paths]
        )

    def start_from(self, path: str, schema: StructType) -> None:
        """Create the table from external files without copying or modifying them."""
        self._point_to(
            {**self._state(), "schema": schema.jsonValue(), "adopted": [path]}
        )

    def replace(
        self,
        rows: DataFrame,
        partition: Column | None = None,
        stamp: IdempotencyKey | None = None,
    ) -> int:
        """Overwrite the entire table with the given rows."""
        empty_state = {**self._state(), "schema": None, "folders": {}, "adopted": []}
        return self._write(rows, empty_state, partition, stamp)

    def append(
        self,
        rows: DataFrame,
        partition: Column | None = None,
        stamp: IdempotencyKey | None = None,
    ) -> int:
        """Append rows. New columns are merged into the schema and are null for existing rows."""
        return self._write(rows, self._state(), partition, stamp)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition: Column,
        labels: Collection[str],
        stamp: IdempotencyKey | None = None,
    ) -> int:
        """Overwrite the given partitions, clearing any that receive no rows."""
        state = self._state()
        retained = {
            folder: label
            for folder, label in state["folders"].items()
            if label not in labels
        }
        return self._write(rows, {**state, "folders": retained}, partition, stamp)

    def divide(self, partition: Column) -> None:
        """Rewrite any unpartitioned rows into partitions."""
        state = self._state()
        retained = {
            folder: label
            for folder, label in state["folders"].items()
            if label is not None
        }
        new_state = {**state, "folders": retained, "adopted": []}
        if unpartitioned := sorted(
            set(self._paths(state, None)) - set(self._paths(new_state, None))
        ):
            self._write(
                rebalance_by_partition(self._load(state, unpartitioned), partition),
                new_state,
                partition,
                None,
            )

    def confirm(self, stamp: IdempotencyKey) -> None:
        """Commit the idempotency key without changing the table's data."""
        state = self._state()
        self._point_to(
            {**state, "stamps": state["stamps"] | {stamp.writer: stamp.batch}}
        )

    def _write(
        self,
        rows: DataFrame,
        state: dict,
        partition: Column | None,
        stamp: IdempotencyKey | None,
    ) -> int:
        if stamp and state["stamps"].get(stamp.writer) == stamp.batch:
            return 0
        schema = _merge_schemas(state["schema"], rows.schema)
        folder = f"data/{state['version'] + 1:08d}-{uuid.uuid4().hex[:12]}"
        partition_col = None if partition is None else _unique_partition_column(rows)
        if partition_col:
            rows = rows.withColumn(partition_col, partition)
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.save(
            f"{self.root.path}/{folder}",
            format=self.file_format.name,
            partitionBy=partition_col,
            **self.file_format.write_options,
        )
        row_count = observation.get["rows"]
        if partition is None:
            added = {folder: None} if row_count else {}
        else:
            names = (self.root / folder).names()
            added = {
                f"{folder}/{name}": name.removeprefix(f"{partition_col}=")
                for name in names
            }
        state = {
            **state,
            "schema": schema.jsonValue(),
            "folders": state["folders"] | added,
            "stamps": state["stamps"] | ({stamp.writer: stamp.batch} if stamp else {}),
        }
        # Skip the commit for no-op writes so that downstream tables are not invalidated.
        if state != self._state():
            self._point_to(state)
        return row_count

    def _load(self, state: dict, paths: list[str]) -> DataFrame:
        if not state["version"]:
            raise FileNotFoundError(f"no table is stored at {self.root.path}")
        schema = StructType.fromJson(state["schema"])
        if not paths:
            return no_rows(self.spark, schema)
        reader = self.spark.read.format(self.file_format.name).schema(schema)
        return reader.options(**self.file_format.read_options).load(paths)

    def _paths(self, state: dict, labels: Collection[str] | None) -> list[str]:
        if labels is not None and (
            state["adopted"] or None in state["folders"].values()
        ):
            raise ValueError(f"{self.root.path} is not divided into partitions")
        return state["adopted"] + [
            f"{self.root.path}/{folder}"
            for folder, label in state["folders"].items()
            if labels is None or label in labels
        ]

    def _pointer(self, version: int) -> Location:
        return self._pointers / _version_file_name(version)

    def _state(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if not version:
            return {
                "version": 0,
                "schema": None,
                "adopted": [],
                "folders": {},
                "stamps": {},
            }
        return json.loads(self._pointer(version).read_text())

    def _point_to(self, state: dict) -> None:
        version = state["version"] + 1
        self._pointers.create_file(
            _version_file_name(version), json.dumps({**state, "version": version})
        )


def _unique_partition_column(rows: DataFrame) -> str:
    """Return a partition column name that is not already in use (case-insensitive)."""
    name = "table_partition"
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _merge_schemas(stored: dict | None, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raise TypeError if a column's type changes."""
    columns = (
        {column.name: column for column in StructType.fromJson(stored)}
        if stored
        else {}
    )
    for column in incoming:
        expected_type = columns.setdefault(column.name, column).dataType.simpleString()
        if expected_type != column.dataType.simpleString():
            raise TypeError(f"column {column.name} is stored as {expected_type}")
    return StructType(list(columns.values())).toNullable()
