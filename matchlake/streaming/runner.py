"""Read input tables as streams and process their backlog in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from matchlake.lake import Lake
from matchlake.sources.files import Location
from matchlake.sources.schemas import SCHEMAS
from matchlake.sources.scratch import scratch_scope
from matchlake.sources.stored_table import IdempotencyKey, no_rows

# Processes one micro-batch and returns the row count to log. Must be idempotent: after an
# interruption, Spark replays the last batch with the same idempotency key.
BatchHandler = Callable[[DataFrame, IdempotencyKey], int]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PARTITIONS = 4
_ROW_ID_COLUMNS = ("fetch_id", "record_id")


class StreamJob:
    """A named streaming job, checkpointed in the warehouse under ``streams/<name>``."""

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.name = name
        self.folder = Location(lake.spark, f"{lake.warehouse_dir}/streams/{name}")
        self.progress = self.folder / "progress"

    def read(self, table_name: str, missing_ok: bool = False) -> DataFrame:
        """Stream an input table's source files plus the rows jobs appended in the warehouse."""
        schema = SCHEMAS[table_name]
        source = self.lake.delivery(table_name)
        raw_table = self.lake.table("raw", table_name)
        appended = (
            raw_table.read_since(1)
            if raw_table.exists()
            else no_rows(self.lake.spark, schema)
        )
        # Spark only streams directories, so a single file is copied. The checkpoint requires a
        # fixed number of sources, so an empty directory then serves as a placeholder.
        if source.is_file():
            appended = (
                self.lake.spark.read.schema(schema).parquet(source.path).union(appended)
            )
        if source.is_file() or (
            not source.exists() and (missing_ok or raw_table.exists())
        ):
            source = (self.folder / "undelivered").create_folder()
        staging_dir = self._in_pieces(appended, table_name)
        return self._files(source, schema).union(self._files(staging_dir, schema))

    def read_run_log(self) -> DataFrame:
        """Read the input run log and the warehouse run log as one stream.

        This job's own entries are excluded; otherwise each run would produce input for the next.
        """
        reader = self.lake.spark.readStream.schema(SCHEMAS["job_runs"])
        reader = reader.option(
            "maxFilesPerTrigger", self.lake.settings.max_files_per_batch
        )
        warehouse_log = reader.json(self.lake.log.folder.create_folder().path)
        input_log = self.read("job_runs", missing_ok=True)
        return input_log.union(
            warehouse_log.where(warehouse_log["job_name"] != self.name)
        )

    def run(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Process all available rows with the handler, logging each batch."""
        self._finish(self._writer(stream, handler).start())

    def run_small_aggregate(self, aggregate: DataFrame, handler: BatchHandler) -> None:
        """Run an aggregation in update mode, passing each batch's changed groups to the handler.

        A stream keeps one state store per shuffle partition, fixed when it first starts. A typical
        cluster's partition count would be far too high for a few counters.
        """
        conf = self.lake.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(_SHUFFLE_PARTITIONS_KEY, _STATE_STORE_PARTITIONS)
        try:
            query = self._writer(aggregate, handler).outputMode("update").start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
        self._finish(query)

    def _writer(self, stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self.lake.log.run(self.name) as run, scratch_scope(self.lake.spark):
                run.records = handler(batch, IdempotencyKey(self.name, batch_id))

        return (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.progress.path)
            .trigger(availableNow=True)
        )

    @staticmethod
    def _finish(query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _files(self, source_dir: Location, schema: StructType) -> DataFrame:
        spark = self.lake.spark
        settings = self.lake.settings
        file_count = len(
            spark.read.schema(schema).parquet(source_dir.path).inputFiles()
        )
        max_files = min(
            settings.max_files_per_batch, max(1, file_count // settings.stream_batches)
        )
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
        return reader.parquet(source_dir.path)

    def _in_pieces(self, df: DataFrame, table_name: str) -> Location:
        """Copy rows that cannot be streamed in place to a staging directory for this job.

        Rows that are already staged are skipped, matched by ID if the table has one.
        """
        staging_dir = self.folder / table_name
        if staging_dir.exists():
            staged = self.lake.spark.read.schema(df.schema).parquet(staging_dir.path)
            key = [name for name in df.columns if name in _ROW_ID_COLUMNS]
            df = (
                df.join(staged.select(*key), key, "anti")
                if key
                else df.exceptAll(staged)
            )
        row_count = df.count()
        if row_count or not staging_dir.exists():
            max_records = math.ceil(row_count / self.lake.settings.stream_batches)
            df.write.option("maxRecordsPerFile", max_records).parquet(
                staging_dir.path, mode="append"
            )
        return staging_dir
