"""Access to a job's source tables and output warehouse."""

import hashlib
import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchlake.settings import Settings
from matchlake.sources.files import Location
from matchlake.sources.run_log import RunLog
from matchlake.sources.schemas import SCHEMAS
from matchlake.sources.scratch import materialize_and_count, create_scratch_dir
from matchlake.sources.stored_table import FileFormat, StoredTable, no_rows


def compute_digest(*values: object) -> str:
    """Return a short hash of the values for change detection."""
    return hashlib.sha256(json.dumps(values, default=str).encode()).hexdigest()[:16]


class Lake:
    """Inputs, outputs and settings of a run. Every job takes these arguments.

    Args:
        spark: the session to run on.
        data_dir: read-only directory with each input table as ``<name>.parquet`` (file or folder).
        warehouse_dir: output directory, with tables at ``<layer>/<name>``. Jobs that share it reuse
            each other's output and resume after interruptions. Defaults to a new scratch directory.
        settings: seasons, thresholds and optional corrections.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.warehouse_dir = Location(
            spark, warehouse_dir or create_scratch_dir(spark)
        ).absolute_path()
        self.settings = settings or Settings()

    @cached_property
    def log(self) -> RunLog:
        return RunLog(self.spark, f"{self.warehouse_dir}/monitoring/job_runs")

    def table(
        self, layer: str, name: str, file_format: FileFormat | None = None
    ) -> StoredTable:
        """Return a warehouse table. The table and its layer are created on first write."""
        return StoredTable(
            self.spark, f"{self.warehouse_dir}/{layer}/{name}", file_format
        )

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a warehouse table, log the row count, and read the table back."""
        table = self.table(layer, name)
        with self.log.run(f"{layer}.{name}") as run:
            run.records = table.replace(df)
        return table.read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Register a DataFrame as a temporary view without copying its data."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def publish_table(
        self, name: str, table: StoredTable, exclude_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a table's current version as a temp view and, if configured, a catalog view."""
        df = table.read().drop(*exclude_columns)
        if database := self.settings.catalog_database:
            query = _build_parquet_query(table.folders(), df)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {query}")
        return self.publish(name, df)

    def set_aside(self, name: str, rejected_df: DataFrame) -> int:
        """Write a run's rejected records to the ``rejects`` layer and return their count."""
        return self.table("rejects", name).replace(rejected_df)

    def delivery(self, name: str) -> Location:
        """Return the source location of an input table."""
        return Location(self.spark, f"{self.data_dir}/{name}.parquet")

    def delivery_version(self, name: str) -> str:
        """Return a digest that changes when an input table's source is replaced or appended to."""
        source = self.delivery(name)
        metadata = (source.size(), source.modified_at()) if source.exists() else ()
        return compute_digest(source.absolute_path(), *metadata)

    def version(self, name: str) -> str:
        """Return a digest that changes whenever ``read`` may return different rows."""
        return compute_digest(
            self.table("raw", name).version(), self.delivery_version(name)
        )

    def read(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read an input table from the raw layer if it exists there, otherwise from its source."""
        raw_table = self.table("raw", name)
        source = self.delivery(name)
        if raw_table.exists():
            return raw_table.read()
        if missing_ok and not source.exists():
            return no_rows(self.spark, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(source.path)

    def extendable(self, name: str) -> StoredTable:
        """Return an input's writable raw table, initialized on first use from any source data."""
        table = self.table("raw", name)
        source = self.delivery(name)
        if table.exists():
            return table
        if source.exists():
            table.start_from(source.absolute_path(), SCHEMAS[name])
        else:
            table.replace(no_rows(self.spark, SCHEMAS[name]))
        return table

    def add_missing(
        self, name: str, df: DataFrame, key: Sequence[str] | None = None
    ) -> int:
        """Append rows with a new key (default: all columns) to an input table; return the count."""
        table = self.extendable(name)
        key = list(key or df.columns)
        existing_df = table.read()
        if set(key) <= set(existing_df.columns):
            df = df.join(existing_df.select(*key).distinct(), key, "anti")
        return table.append(df)

    def take_in(self, name: str, df: DataFrame) -> int:
        """Like ``add_missing``, but return the input row count, including rows already present."""
        df, row_count = materialize_and_count(df)
        self.add_missing(name, df)
        return row_count


def _build_parquet_query(folders: Sequence[str], reference_df: DataFrame) -> str:
    """Build SQL that selects a DataFrame's columns from zero or more Parquet folders."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in reference_df.dtypes
    )
    selects = [
        f"SELECT {', '.join(reference_df.columns)} FROM parquet.`{folder}`"
        for folder in folders
    ]
    return " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"
