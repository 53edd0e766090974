"""Read WARC records from ZIP-packaged web archives, such as WACZ files, without extracting them.

``read_index`` parses each archive's central directory and CDXJ indexes into a DataFrame of byte ranges. Filter or join
it as needed, then pass it to ``read_records`` to fetch only the remaining ranges. Large archives are read by multiple
tasks in parallel.
"""

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelcast.llm import zip_ranges
from panelcast.llm.archive_writer import MANIFEST, resolve_task_folder_uri
from panelcast.llm.partitioning import (
    arrow_schema,
    rows_to_columns,
    salted_join,
    shuffle_partitions,
)
from panelcast.llm.zip_ranges import GZIP_FORMAT
from panelcast.sources.folders import Folder

# Archives are divided into splits of this size. Records that start in the same split are read by the same task.
MAX_READ_BYTES = 4 << 20
# Consecutive ranges are coalesced into one read unless the gap between them exceeds this size.
MAX_GAP_BYTES = 64 << 10
INDEX_BATCH_ROWS = 50_000

INDEX_SCHEMA = "archive string, member string, url string, mime string, offset bigint, length bigint"
RECORD_SCHEMA = """
    archive string, offset bigint, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, payload_bytes bigint, payload binary"""


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """List ``archive`` paths from the folder's manifest, or by a recursive glob on ``pattern`` if it has none."""
    if Folder(spark, resolve_task_folder_uri(spark, folder)).has(MANIFEST):
        return spark.read.schema("archive string").parquet(f"{folder}/{MANIFEST}")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(col("path").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record of each ``archive``, with its ``offset`` and ``length`` in the ZIP file.

    Indexes may be stored, deflated or gzipped. Null paths, duplicate paths and other columns are ignored, and empty
    input returns no rows. The job fails with the archive's path if the archive is corrupt, has WARC members but no
    index, or applies ZIP compression to an indexed member, which prevents range reads.
    """
    schema = arrow_schema(INDEX_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["archive"].to_pylist()
            for entry in _read_archive_entries(path)
        )
        while rows := list(islice(entries, INDEX_BATCH_ROWS)):
            yield pa.record_batch(rows_to_columns(rows, schema.names), schema=schema)

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(shuffle_partitions(archives), "archive")
        .distinct()
    )
    return paths.mapInArrow(read_partition, INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and parse the plain or gzipped record at each ``archive``, ``offset`` and ``length``.

    ``payload`` is the record's content block without any HTTP header. For revisit records, ``payload`` is null and
    ``payload_bytes`` is the HTTP Content-Length. Missing header fields are null. Input rows are not deduplicated.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for (path, _), rows in groupby(range_rows, key=lambda row: row[:2]):
            records = [
                (path, offset, *_parse_record(raw))
                for offset, raw in _fetch_ranges(path, [row[2:] for row in rows])
            ]
            yield pa.record_batch(rows_to_columns(records, schema.names), schema=schema)

    split_id = expr(f"offset div {MAX_READ_BYTES}").alias("stretch")
    ranges = index.select("archive", split_id, "offset", "length").dropna()
    partitioned = ranges.repartition(shuffle_partitions(index), "archive", "stretch")
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the record it refers to, if present. ``records`` is scanned more than once."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    payloads = originals.select(
        col("record_id").alias("refers_to"), "payload"
    ).dropDuplicates(["refers_to"])
    revisits = records.filter(is_revisit).drop("payload")
    return originals.unionByName(
        salted_join(revisits, payloads, ["refers_to"], "offset")
    )


def _read_archive_entries(path: str) -> Iterator[tuple]:
    try:
        with zip_ranges.open_random_access(path) as file:
            members = zip_ranges.members(file)
            warcs = [
                member
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
            ]
            indexes = [
                member
                for member in members
                if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if warcs and not indexes:
                raise ValueError("It has no CDXJ index.")
            warcs_by_name = {
                posixpath.basename(warc.name): (
                    warc,
                    zip_ranges.read_data_offset(file, warc),
                )
                for warc in warcs
            }
            for entry in (
                entry for index in indexes for entry in _read_index_entries(file, index)
            ):
                warc, data_offset = warcs_by_name[posixpath.basename(entry["filename"])]
                offset, length = int(entry["offset"]), int(entry["length"])
                if (
                    warc.method != zip_ranges.STORED
                    or not 0 <= offset <= warc.stored_size - length
                ):
                    raise ValueError(
                        f"{warc.name} is compressed, or lacks the {length} bytes at {offset}."
                    )
                yield path, warc.name, entry.get("url"), entry.get(
                    "mime"
                ), data_offset + offset, length
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(f"Cannot read the archive {path}: {error!r}") from error


def _read_index_entries(
    file: pa.NativeFile, index: zip_ranges.ZipMember
) -> Iterator[dict]:
    chunks = zip_ranges.content(file, index)
    for line in _lines(
        zip_ranges.decompress_chunks(chunks, GZIP_FORMAT)
        if index.name.endswith(".gz")
        else chunks
    ):
        if line.strip() and not line.startswith((b"!meta ", b"!OpenWayback-CDXJ ")):
            yield json.loads(line.split(b" ", 2)[-1])


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _fetch_ranges(
    path: str, ranges: list[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, bytes)`` for each range, coalescing nearby reads. ``ranges`` must be sorted by offset."""
    range_groups = [[ranges[0]]]
    for offset, length in ranges[1:]:
        if offset > sum(range_groups[-1][-1]) + MAX_GAP_BYTES:
            range_groups.append([])
        range_groups[-1].append((offset, length))
    with zip_ranges.open_random_access(path) as file:
        for group in range_groups:
            start = group[0][0]
            content = zip_ranges.read_exactly(file, start, max(map(sum, group)) - start)
            yield from (
                (offset, content[offset - start : offset - start + length])
                for offset, length in group
            )


def _parse_record(raw: bytes) -> tuple:
    record = zlib.decompress(raw, GZIP_FORMAT) if raw.startswith(b"\x1f\x8b") else raw
    headers, body = _split_header(record)
    if not record.startswith(b"WARC/") or not 0 <= (
        size := int(headers.get("content-length", -1))
    ) <= len(body):
        raise ValueError(
            f"An index points at something that is not a whole WARC record: {record[:40]!r}"
        )
    http_headers, payload = {}, body[:size]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(payload)
    n_bytes = len(payload)
    if headers.get("warc-type") == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        n_bytes = int(content_length) if content_length.isdecimal() else None
    record_id, refers_to = (
        headers.get(f"warc-{name}", "").strip("<>") or None
        for name in ("record-id", "refers-to")
    )
    metadata = (headers.get(f"warc-{name}") for name in ("type", "target-uri", "date"))
    return (
        record_id,
        *metadata,
        refers_to,
        headers.get("warc-payload-digest"),
        n_bytes,
        payload,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is skipped."""
    header, _, body = message.partition(b"\r\n\r\n")
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body
