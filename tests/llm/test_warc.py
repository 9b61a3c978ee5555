import gzip
import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from matchlake.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.support import prose, with_clashing_columns
from tests.support import rows

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def make_pages_df(spark, pages):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, page)) for page in pages], SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(2))


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rng = random.Random(1)
    # The second page is crafted to look like a WARC record boundary.
    bodies = [
        prose(rng, 200_000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n战\x00" * 4,
    ]
    bodies += [prose(rng, 60) for _ in range(40)]
    bodies += rng.choices(bodies, k=40)
    pages = [(n, f"https://pages.example/{n}", body) for n, body in enumerate(bodies)]
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    return pages, write_archives(
        make_pages_df(spark, pages), str(archive_dir), file_bytes=8_000
    )


def test_selected_pages_round_trip_including_revisits(archived):
    pages, index = archived
    assert rows(read_pages(index, index)) == pages
    assert rows(read_pages(index.where("url LIKE '%7'"), index)) == pages[7::10]


def test_writes_standard_warc_files_with_valid_index_offsets(archived):
    pages, index = archived
    entries = index.collect()
    assert len({entry.file for entry in entries}) > 2
    for entry in entries:
        member = local(entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        digest = hashlib.sha256(pages[entry.page_id][2].encode()).hexdigest()
        assert entry.payload_digest == digest
        assert f"WARC-Target-URI: {entry.url}\r\n".encode() in gzip.decompress(member)

    types = []
    for file in {entry.file for entry in entries}:
        remaining = gzip.decompress(local(file).read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            types += re.findall(
                rb"\AWARC/1.1\r\nWARC-Type: (\w+)\r\nWARC-Record-ID: <urn", header
            )
            remaining = remaining[
                int(re.search(rb"Content-Length: (\d+)", header)[1]) :
            ]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    assert (types.count(b"response"), types.count(b"revisit")) == (42, 40)


def test_rebuilds_index_from_archives(spark, archived):
    _, index = archived
    assert rows(index_archives(spark, str(local(index.first().file).parent))) == rows(
        index
    )


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    # Synthetic records whose types, header formats and digests differ from this library's output.
    def make_member(warc_type: str, block: str, extra: str = "") -> bytes:
        header = f"warc-type: {warc_type}\r\nWARC-Target-URI:u\r\n{extra}Content-Length: {len(block)}"
        return gzip.compress(f"WARC/1.0\r\n{header}\r\n\r\n{block}\r\n\r\n".encode())

    digest = "WARC-Payload-Digest: sha1:MADEUP\r\n"
    http_header = "HTTP/1.1 200 OK\r\n\r\n"
    members = [
        make_member("request", "GET /"),
        make_member("response", f"{http_header}one", digest),
    ]
    members += [
        make_member("revisit", "", digest),
        make_member("response", f"{http_header}two"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    index = index_archives(spark, str(tmp_path))
    assert rows(read_pages(index, index)) == [
        (None, "u", html) for html in ("one", "one", "two")
    ]


def test_coalesce_ranges_respects_gap_and_size_limits():
    locations = [
        ("a", 0),
        ("a", 10),
        ("a", 10),
        ("a", 25),
        ("a", 35),
        ("a", 51),
        ("b", 61),
    ]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in locations
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 10, 25],
        [35],
        [51],
        [61],
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    edge_cases = [
        (0, None, large),
        (0, None, large),
        (5, "a b\r\né", large),
        (None, "", large),
    ]
    edge_cases += [(6, "u", small), (7, "u", small), (8, "u", None)]
    records = read_records(
        write_archives(make_pages_df(spark, edge_cases), str(tmp_path / "odd"))
    )
    assert rows(records.drop("payload_digest")) == [
        (None, None, "response", None, large.encode()),
        *[(0, None, "response", None, large.encode())] * 2,
        (5, "a%20b%0D%0A%C3%A9", "revisit", 0, None),
        (6, "u", "response", None, small.encode()),
        (7, "u", "response", None, small.encode()),
        (8, "u", "response", None, b""),
    ]
    assert (
        rows(
            read_records(
                write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
            )
        )
        == []
    )


def test_corruption_only_fails_reads_of_the_affected_record(spark, tmp_path):
    index = write_archives(
        make_pages_df(spark, [(1, "u", "one"), (2, "u", "two")]), str(tmp_path)
    )
    entry = index.where("page_id = 2").first()
    # Deliberately corrupt the second page's record.
    with local(entry.file).open("r+b") as file:
        file.seek(entry.offset + 20)
        file.write(b"damage")
    assert rows(read_records(index.where("page_id = 1")), "payload") == [(b"one",)]
    with pytest.raises(PythonException, match="is damaged"):
        read_records(index).collect()
