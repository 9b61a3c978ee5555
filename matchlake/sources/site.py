"""Fetch site pages on executors with bounded concurrency, or replay recorded responses."""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from matchlake.operators.dedup import latest_per_key, top_n_per_key
from matchlake.settings import Settings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sends one request given (url, POST form or None, timeout in seconds) and returns (status, text).
# Raises OSError if no response is received.
Transport = Callable[[str, str | None, float], tuple[int, str | None]]

_RESPONSE_SCHEMA = StructType(
    [
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("text", StringType()),
        StructField("attempts", IntegerType()),
    ]
)
# Transient failures that may succeed on retry.
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
_MAX_BUFFERED_PAGES = 200


def http_transport(
    url: str, form: str | None, timeout: float
) -> tuple[int, str | None]:
    """GET the URL, or POST the form to it."""
    try:
        request = Request(url, form and form.encode(), {"User-Agent": "matchlake"})
        with urlopen(request, timeout=timeout) as response:
            charset = response.headers.get_content_charset() or "utf-8"
            return response.status, response.read().decode(charset, "replace")
    except HTTPError as http_error:
        return http_error.code, None
    except (HTTPException, LookupError, ValueError) as error:
        raise OSError(f"no readable answer from {url}") from error


def fetch_pages(
    requests: DataFrame, settings: Settings, transport: Transport
) -> DataFrame:
    """Fetch each row's ``url`` and add ``fetched_at``, ``http_status``, ``text`` and ``attempts``.

    Rows with a ``form`` use POST. Requests that get no response are kept with a null status.
    Concurrency is capped at ``fetch_tasks`` times ``fetch_connections_per_task``, regardless of
    cluster size. Every action on the result repeats the requests, so materialize it first.
    """
    max_attempts = settings.fetch_attempts
    timeout = settings.fetch_timeout_seconds
    backoff = settings.fetch_pause_seconds
    max_connections = settings.fetch_connections_per_task
    response_type = to_arrow_type(_RESPONSE_SCHEMA)

    def fetch(url: str, form: str | None) -> tuple:
        for attempt in range(1, max_attempts + 1):
            try:
                status, text = transport(url, form, timeout)
            except OSError:
                status, text = None, None
            if status not in _RETRYABLE_STATUSES or attempt == max_attempts:
                break
            time.sleep(backoff * attempt)
        return datetime.now(timezone.utc), status, text, attempt

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _MAX_BUFFERED_PAGES):
                    chunk = batch.slice(offset, _MAX_BUFFERED_PAGES)
                    results = pool.map(
                        fetch, chunk["url"].to_pylist(), chunk["form"].to_pylist()
                    )
                    columns = (
                        chunk.columns + pa.array(list(results), response_type).flatten()
                    )
                    yield pa.record_batch(
                        columns, chunk.schema.names + _RESPONSE_SCHEMA.names
                    )

    return requests.repartition(settings.fetch_tasks, "url").mapInArrow(
        fetch_batches, StructType([*requests.schema, *_RESPONSE_SCHEMA])
    )


def recorded_answers(
    requests: DataFrame, settings: Settings, responses: DataFrame
) -> DataFrame:
    """Simulate ``fetch_pages`` by replaying each URL's ``responses`` in order, one per attempt.

    Timed-out responses and URLs with no recorded response get a null status and text.
    """
    matched = responses.join(requests.select("url"), "url", "semi")
    within_timeout = F.col("elapsed_ms") <= settings.fetch_timeout_seconds * 1000
    attempts = top_n_per_key(
        matched, ["url"], ["response_id"], settings.fetch_attempts
    ).select(
        "url",
        F.when(within_timeout, F.col("http_status")).alias("http_status"),
        F.when(within_timeout, F.col("body")).alias("text"),
        F.col("place").alias("attempts"),
    )
    # Select the first non-retryable response, falling back to the last attempt.
    is_final = ~F.col("http_status").isin(*filter(None, _RETRYABLE_STATUSES))
    ranked = attempts.withColumn("finality", F.when(is_final, -F.col("attempts")))
    results = latest_per_key(ranked, ["url"], ["finality", "attempts"]).drop("finality")
    fetches = requests.withColumn("fetched_at", F.current_timestamp()).join(
        results, "url", "left"
    )
    return fetches.fillna({"attempts": settings.fetch_attempts})
