import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from panelcast.llm import jobs, zip_ranges
from panelcast.llm.archive_reader import (
    list_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from panelcast.llm.archive_writer import write_archives
from tests.llm.corpus import random_words, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
# The first page is crafted to mimic a WARC record boundary.
ROWS = [
    (
        1,
        "https://example.org/é\r\nWARC-Type: forged",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (2, None, None),
    (3, "", ""),
    (4, "https://example.org/long", " ".join(random_words(1, 1_500_000))),
    *((page_id, "https://example.org/99", "x" * 99) for page_id in (5, 6)),
    *(
        (page_id, f"https://example.org/{page_id}", "é" * 50)
        for page_id in (9, -7, 8, 8, *range(20, 60))
    ),
]


def expected_records(rows: list[tuple]) -> list[tuple]:
    first_id_by_payload, results = {}, []
    for page_id, payload in sorted((row[0], (row[-1] or "").encode()) for row in rows):
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        results.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return results


def write_third_party_package(
    path: Path, warc_compression: int = zipfile.ZIP_STORED
) -> dict[str, bytes]:
    """Simulate a third-party WACZ: plain and gzipped WARCs, a gzipped index, and a fake EOCD in the ZIP comment."""
    payloads = {}
    index_lines = ['!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as package:
        for name, encode in (("plain.warc", bytes), ("pâcked.warc.gz", gzip.compress)):
            member = b"unindexed bytes"
            for url in (f"https://example.org/{name}/{i}" for i in range(3)):
                payloads[url] = url.encode() * 9
                header = (
                    f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
                )
                header += f"Content-Length: {len(payloads[url])}\r\n\r\n"
                record = encode(header.encode() + payloads[url] + b"\r\n\r\n")
                entry = {
                    "url": url,
                    "filename": name,
                    "offset": str(len(member)),
                    "length": str(len(record)),
                }
                index_lines.append(f"key 20200101000000 {json.dumps(entry)}")
                member += record
            package.writestr(f"archive/{name}", member, warc_compression)
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(f"{line}\n".encode()) for line in index_lines),
        )
        package.comment = b"PK\5\6" + bytes(40)
    return payloads


def test_round_trip_job_matches_reference_on_sample_pages(spark, chain, given):
    assert collect_sorted_tuples(
        jobs.archive_round_trip(spark, chain)
    ) == expected_records(given("pages", "page_id", "html"))


@pytest.mark.parametrize("rows", [ROWS, []])
def test_round_trip_job_handles_edge_cases_and_empty_input(
    spark, cluttered, tmp_path, rows
):
    cluttered([*rows, (None, "u", "no id")], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_tuples(
        jobs.archive_round_trip(spark, str(tmp_path))
    ) == expected_records(rows)


def test_archives_preserve_payloads_and_open_with_standard_tools(
    spark, table, tmp_path
):
    archive_dir = tmp_path / "web archives 100%"
    write_archives(
        table(PAGES_SCHEMA, ROWS).coalesce(1), str(archive_dir), archive_bytes=4000
    )
    paths = list(archive_dir.glob("*.wacz"))
    assert len(paths) > 2
    for path in paths:
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    # Simulate a partial file left by a lost executor.
    (archive_dir / "part-unfinished.wacz").write_bytes(paths[0].read_bytes()[:100])
    records = resolve_revisits(
        read_records(read_index(list_archives(spark, str(archive_dir))))
    ).collect()
    expected = [
        (f"urn:page:{page_id}", (html or "").encode()) for page_id, _, html in ROWS
    ]
    assert sorted(
        (record.record_id, bytes(record.payload)) for record in records
    ) == sorted(expected)


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 10])
def test_reads_third_party_packages(spark, tmp_path, monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    payloads = write_third_party_package(tmp_path / "crawl.wacz")
    assert (b"PK\6\6" in (tmp_path / "crawl.wacz").read_bytes()) == (zip64_limit == 10)
    records = read_records(read_index(list_archives(spark, str(tmp_path)))).collect()
    assert {record.url: bytes(record.payload) for record in records} == payloads


def test_reads_single_record_when_all_others_are_corrupt(spark, tmp_path):
    payloads = write_third_party_package(path := tmp_path / "crawl.wacz")
    index_df = read_index(list_archives(spark, str(tmp_path)))
    *other_entries, target_entry = index_df.collect()
    content = bytearray(path.read_bytes())
    for entry in other_entries:
        content[entry.offset : entry.offset + entry.length] = bytes(entry.length)
    path.write_bytes(content)
    assert (
        read_records(index_df.filter(index_df.url == target_entry.url)).first().payload
        == payloads[target_entry.url]
    )


def test_compressed_member_raises_error_with_archive_name(spark, tmp_path):
    write_third_party_package(tmp_path / "crawl.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="crawl.wacz.*is compressed"):
        read_index(list_archives(spark, str(tmp_path))).collect()


def test_rejects_truncated_files():
    zipfile.ZipFile(empty_zip := io.BytesIO(), "w").close()
    assert zip_ranges.members(pa.BufferReader(empty_zip.getvalue())) == []
    for content in (b"", empty_zip.getvalue()[:-1]):
        with pytest.raises(ValueError, match="no ZIP directory"):
            zip_ranges.members(pa.BufferReader(content))


def test_rejects_unsupported_filesystem_before_running_a_job(spark, table):
    # This is a dummy address and is never contacted.
    archive_uri = "ftp://archives.invalid/crawl"
    with pytest.raises(ValueError, match="cannot open archives under ftp:"):
        write_archives(table(PAGES_SCHEMA, ROWS[:1]), archive_uri)
    with pytest.raises(ValueError, match="cannot open archives under ftp:"):
        list_archives(spark, archive_uri)
