"""Write pages as WARC 1.1 records, packaged with their index in ZIP files that follow the WACZ layout.

Tasks write archives directly to shared storage, using unique file names for each attempt. Only archives from successful
attempts are added to the manifest, so a lost executor can leave an orphaned file but never an incorrect record.
"""

import hashlib
import json
import posixpath
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from panelcast.llm.partitioning import salted_join
from panelcast.llm.storage import qualify_path, materialize
from panelcast.llm.text import utf8
from panelcast.llm.zip_ranges import GZIP_FORMAT, SUPPORTED_SCHEMES, resolve_file_system

MANIFEST = "manifest"
RECORD_ID_PREFIX = "urn:page:"
ARCHIVE_BYTES = 256 << 20
GZIP_LEVEL = 1

# Member names required by the WACZ format, and the WARC 1.1 profile for revisits with an identical payload.
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_PACKAGE_MEMBER = "datapackage.json"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to archives of about ``archive_bytes``. ``folder`` must not have a manifest yet.

    Reads ``page_id``, ``url`` and ``html`` and ignores other columns. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the rest as revisits without a payload.
    Returns the manifest, with columns ``archive`` and ``n_records``. Fails fast if the folder's scheme is unsupported.

    Null HTML is written as an empty payload, and long payloads are not truncated. A null or empty URL is replaced by
    the record id, and characters that are invalid in a header are percent-encoded. Duplicate rows are each written,
    with the same record type. Rows with a null id are dropped, and empty input produces no archives.
    """
    spark = pages.sparkSession
    folder = resolve_task_folder_uri(pages.sparkSession, folder)
    captures = (
        pages.filter(col("page_id").isNotNull())
        .select(
            col("page_id").cast("bigint"),
            utf8("url").alias("url"),
            utf8("html").alias("payload"),
        )
        .withColumn("digest", sha2("payload", 256))
    )
    digests = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        ),
        "payloads",
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("n_pages")
    )
    duplicates = salted_join(
        digests,
        originals.filter("n_pages > 1").drop("n_pages"),
        ["digest"],
        "page_id",
        "inner",
    )
    revisits = materialize(
        duplicates.filter(col("page_id") != col("refers_to")).distinct(), "revisits"
    )

    records = captures.join(revisits, ["page_id", "digest"], "left")
    write = partial(
        _write_partition,
        folder,
        archive_bytes,
        (captured_at or datetime.now(UTC)).astimezone(UTC),
    )
    manifest = records.mapInArrow(write, "archive string, n_records bigint")
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}")


def resolve_task_folder_uri(spark: SparkSession, folder: str) -> str:
    """Validate the folder's scheme and return its URI. Tasks open it without the session's Hadoop configuration."""
    if (
        urlsplit(str(folder)).scheme or urlsplit(qualify_path(spark, folder)).scheme
    ) not in SUPPORTED_SCHEMES:
        raise ValueError(
            f"Tasks cannot open archives under {folder}. Use one of the schemes {', '.join(SUPPORTED_SCHEMES)}."
        )
    return qualify_path(spark, folder)


def _write_partition(
    folder: str,
    archive_bytes: int,
    captured_at: datetime,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_file_system(folder)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    records = (
        _build_record(date, **page) for batch in batches for page in batch.to_pylist()
    )
    for first_record in records:
        name = f"part-{uuid.uuid4().hex}.wacz"
        fs.create_dir(base_path)
        with fs.open_output_stream(
            f"{base_path}/{name}", buffer_size=1 << 20
        ) as stream:
            n_records = _write_package(
                stream, chain([first_record], records), archive_bytes, timestamp
            )
        yield pa.record_batch(
            {"archive": [f"{folder}/{name}"], "n_records": [n_records]}
        )


def _write_package(
    stream: pa.NativeFile,
    records: Iterator[tuple[bytes, dict]],
    max_bytes: int,
    timestamp: str,
) -> int:
    """Write records until ``max_bytes`` is reached. The WARC member skips ZIP compression to allow range reads."""
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as warc:
            for record, entry in records:
                compressed = zlib.compress(record, GZIP_LEVEL, GZIP_FORMAT)
                entry |= {
                    "filename": posixpath.basename(_WARC_MEMBER),
                    "offset": size,
                    "length": len(compressed),
                }
                index_lines.append(
                    f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                )
                digest.update(compressed)
                size += warc.write(compressed)
                if size >= max_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, GZIP_LEVEL)
        members = [
            (_WARC_MEMBER, digest, size),
            (_INDEX_MEMBER, hashlib.sha256(index), len(index)),
        ]
        resources = [
            {
                "name": posixpath.basename(path),
                "path": path,
                "hash": f"sha256:{checksum.hexdigest()}",
                "bytes": length,
            }
            for path, checksum, length in members
        ]
        package.writestr(
            _PACKAGE_MEMBER,
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _build_record(
    date: str,
    page_id: int,
    url: bytes,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> tuple[bytes, dict]:
    """Build a page's WARC record and index entry. Revisits keep the HTTP header, which records the payload size."""
    record_id = f"{RECORD_ID_PREFIX}{page_id}"
    target_uri = quote(url, safe=string.punctuation) or record_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{RECORD_ID_PREFIX}{refers_to}>",
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    mime = "text/html" if refers_to is None else "warc/revisit"
    entry = {
        "url": target_uri,
        "mime": mime,
        "status": 200,
        "digest": fields["WARC-Payload-Digest"],
    }
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), entry


def _surt_key(url: str) -> str:
    """Return the SURT key used to sort the index: the lowercased URL with its host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
