"""The append-only log of job runs."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.files import Location
from matchlake.sources.schemas import SCHEMAS
from matchlake.sources.stored_table import no_rows

SUCCESS = "SUCCESS"
PARTIAL_FAILURE = "PARTIAL_FAILURE"
FAILED = "FAILED"

logger = logging.getLogger(__name__)


@dataclass
class Run:
    """Results reported by a job run. Setting ``warning`` marks the run as a partial failure."""

    records: int = 0
    warning: str = ""


class RunLog:
    """A log stored as one JSON file per run, using the ``job_runs`` schema.

    Entries are written without a Spark job, so failures are recorded even when the cluster can no
    longer run tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        # New timestamps are always later than this, even with clock skew between machines.
        self.latest = datetime.min.replace(tzinfo=timezone.utc)

    def now(self) -> str:
        """Return a strictly increasing UTC timestamp in the format used by the log tables."""
        self.latest = max(
            datetime.now(timezone.utc), self.latest + timedelta(microseconds=1)
        )
        return self.latest.strftime("%Y-%m-%dT%H:%M:%S.%f")

    @contextmanager
    def run(self, job_name: str) -> Iterator[Run]:
        """Log one entry with the final status on exit. Exceptions are logged and re-raised."""
        run = Run()
        try:
            yield run
        except Exception as error:
            self._add(job_name, FAILED, "", f"{type(error).__name__}: {error}")
            raise
        status = PARTIAL_FAILURE if run.warning else SUCCESS
        self._add(job_name, status, str(run.records), run.warning)

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return no_rows(self.spark, SCHEMAS["job_runs"])
        return self.spark.read.schema(SCHEMAS["job_runs"]).json(self.folder.path)

    def _add(
        self, job_name: str, status: str, records_processed: str, error: str
    ) -> None:
        values = (job_name, self.now(), status, records_processed, error)
        entry = dict(zip(SCHEMAS["job_runs"].names, values, strict=True))
        self.folder.create_file(f"{uuid.uuid4().hex}.json", json.dumps(entry) + "\n")
        logger.info("%s: %s %s %s", job_name, status, records_processed, error)
