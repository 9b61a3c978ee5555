"""Write pages as indexed WARC 1.1 archives, and read selected records by byte range.

Each record is a separate gzip member, which allows random access. The index is an ordinary
DataFrame with each record's file, offset, length, URL and digest: filter or join it, and
``read_records`` fetches just those ranges, coalescing nearby ones into a single request.

Tasks access the files through ``pyarrow.fs``, which supports local, HDFS, S3, GCS and Azure URIs.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.llm.arrays import SLICE_BYTES, iter_slices
from matchlake.llm.storage import compact, store
from matchlake.operators.joins import join_skewed
from matchlake.sources.files import Location

_PAGE_FIELDS = {
    "page_id": "int64",
    "url": "string",
    "payload_digest": "string",
    "record_type": "string",
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"file": "string", "offset": "int64", "length": "int64"}
)
_RECORD_SCHEMA = pa.schema(_PAGE_FIELDS | {"refers_to": "int64", "payload": "binary"})
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_ROW_BYTES = 1024
_SCAN_BYTES = 64 * 1024
_BYTES_PER_TASK = 32 * 1024 * 1024


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and the path within it."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _encode_uri(url: str | None) -> str:
    """Percent-encode a URL's spaces, control and non-ASCII characters for use in a header."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]") if url else _PLACEHOLDER_URL


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize one WARC record as a gzip member, omitting headers whose value is None."""
    headers = headers | {"Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1, _GZIP_WBITS
    )


def _build_base_headers(record_type: str, date: str) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }


def _build_page_member(page: dict, date: str) -> bytes:
    headers = _build_base_headers(page["record_type"], date) | {
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    if page["record_type"] == "response":
        return _build_gzip_member(headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": _encode_uri(page["refers_to_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["refers_to"],
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches with a few megabytes of payload each."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _ROW_BYTES + len(row["payload"] or b"")
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write pages to new files, rolling over at ``file_bytes``, and yield their index entries."""
    fs, path = _resolve_path(folder)
    for first_page in pages:
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        info_headers = _build_base_headers("warcinfo", date) | {
            "Content-Type": "application/warc-fields"
        }
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as archive:
            offset = archive.write(
                _build_gzip_member(info_headers, b"format: WARC File Format 1.1\r\n")
            )
            for page in chain([first_page], pages):
                length = archive.write(_build_page_member(page, date))
                yield page | {
                    "file": f"{folder}/{filename}",
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _write(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    return _batch_rows(_write_files(pages, folder, date, file_bytes), _INDEX_SCHEMA)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its original, dropping payloads first to avoid shuffling them."""
    candidates = pages.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    candidates = store(candidates.drop("payload"))
    reference = F.struct(
        F.col("page_id").alias("refers_to"), F.col("url").alias("refers_to_url")
    )
    originals = candidates.groupBy("payload_digest").agg(
        F.min(reference).alias("first"), F.count("*").alias("copies")
    )
    duplicates = join_skewed(
        candidates, originals.where("copies > 1"), ["payload_digest"]
    )
    revisits = duplicates.where("first.refers_to < page_id")
    return revisits.select("page_id", "payload_digest", "first.*").distinct()


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 100, file_bytes: int = 2**30
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    The index is also written as Parquet to ``folder/index``, which must not exist yet. It is the
    source of truth for the archives' contents: a task that ran twice may have left an orphan file.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest id is stored as a response and higher ids as
    revisits of it. Pages with a null id and duplicate rows of the lowest id are always responses.
    A missing URL is written as ``about:blank`` and read back as null.
    """
    spark = pages.sparkSession
    folder = Location(spark, folder).absolute_path()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.sha2(payload, 256).alias("payload_digest"),
        payload.alias("payload"),
    )
    revisits = _find_revisits(pages, min_revisit_bytes)
    records = join_skewed(pages, revisits, ["page_id", "payload_digest"], "left")
    record_type = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = records.withColumn("record_type", record_type).mapInArrow(
        partial(_write, folder, date, file_bytes), from_arrow_schema(_INDEX_SCHEMA)
    )
    compact(index).write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Coalesce index entries, sorted by file and offset, into one group per range read."""
    group = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in lines}
    _, _, payload = body[: int(headers["content-length"])].partition(b"\r\n\r\n")
    url = headers.get("warc-target-uri")
    digest = headers.get("warc-payload-digest")
    page_id = headers.get("page-id")
    refers_to = headers.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": None if url == _PLACEHOLDER_URL else url,
        "payload_digest": (
            digest.removeprefix("sha256:") if digest else sha256(payload).hexdigest()
        ),
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if headers["warc-type"] == "response" else None,
    }


def _scan_index_entries(file: str) -> Iterator[dict]:
    """Yield index entries for an archive's responses and revisits in a single pass."""
    fs, path = _resolve_path(file)
    with fs.open_input_stream(path, compression=None) as archive:
        offset, buffer = 0, b""
        while buffer := buffer or archive.read(_SCAN_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (data := buffer or archive.read(_SCAN_BYTES)):
                    raise ValueError(f"{path} ends within the record at byte {offset}")
                chunks.append(decompressor.decompress(data))
                buffer = decompressor.unused_data
                length += len(data) - len(buffer)
            record = _parse_record(b"".join(chunks))
            if record["record_type"] in ("response", "revisit"):
                yield record | {"file": file, "offset": offset, "length": length}
            offset += length


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index the ``.warc.gz`` files in a folder, including those written by other tools.

    Each record must be a separate gzip member. Digests come from the record headers, falling back
    to the payload's SHA-256. A corrupt file fails the job.
    """

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch["path"].to_pylist())
        return _batch_rows(
            (entry for file in files for entry in _scan_index_entries(file)),
            _INDEX_SCHEMA,
        )

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )
    return store(files.mapInArrow(scan_files, from_arrow_schema(_INDEX_SCHEMA)))


def _fetch_records(group: list[dict]) -> Iterator[dict]:
    """Fetch the records for a group of nearby index entries with a single range read."""
    fs, path = _resolve_path(group[0]["file"])
    start = group[0]["offset"]
    end = group[-1]["offset"] + group[-1]["length"]
    with fs.open_input_file(path) as archive:
        data = memoryview(archive.read_at(end - start, start))
    for entry in group:
        try:
            yield _parse_record(
                zlib.decompress(
                    data[entry["offset"] - start :][: entry["length"]], _GZIP_WBITS
                )
            )
        except zlib.error as error:
            raise ValueError(f"{path} is damaged at byte {entry['offset']}") from error


def _read_record_batches(
    max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    groups = coalesce_ranges(entries, max_gap, SLICE_BYTES)
    return _batch_rows(chain.from_iterable(map(_fetch_records, groups)), _RECORD_SCHEMA)


def read_records(index: DataFrame, max_gap: int = 64 * 1024) -> DataFrame:
    """Read the record referenced by each row of a full or filtered index.

    Returns ``page_id``, ``url``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload``
    as stored in the archive; revisits have a null payload. Ranges at most ``max_gap`` bytes apart
    are fetched together. A corrupt record fails the job.
    """
    ranges = index.select("file", "offset", "length")
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK,
        index.sparkSession.sparkContext.defaultParallelism,
    )
    sort_keys = ["file", "offset"]
    sorted_ranges = ranges.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_ranges.mapInArrow(
        partial(_read_record_batches, max_gap), from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for selected rows of ``index``, resolving revisits.

    Each distinct payload is read once, from a response anywhere in the index.
    """
    requested = selected.select("page_id", "url", "payload_digest")
    first_range = F.min(F.struct("file", "offset", "length")).alias("place")
    responses = (
        index.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(first_range)
    )
    matched = responses.join(
        requested.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = read_records(store(matched.select("place.*"))).select(
        "payload_digest", "payload"
    )
    pages = join_skewed(requested, payloads, ["payload_digest"])
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))
