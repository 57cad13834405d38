"""Write WARC records to ZIP packages in the WACZ layout, and read them back by byte range without extraction.

A package contains `archive/data.warc.gz`, stored without ZIP compression so that each record is a directly readable
gzip member; `indexes/index.cdxj`, with each record's offset and length; and `datapackage.json`. The reader loads the
indexes as a table, so filtering on URL or digest prunes the bytes fetched, and many tasks can read one large package.
"""

import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, sha1, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from reelspark.llm.batches import Batches, iter_sorted_groups
from reelspark.llm.task_files import (
    commit_manifest,
    create_file,
    open_file,
    read_manifest,
    unique_filename,
)
from reelspark.llm.zip_directory import STORED, iter_member_lines, iter_zip_members
from reelspark.operators.scale.joins import lookup_join
from reelspark.session import get_shuffle_partitions
from reelspark.sources.location import Location
from reelspark.sources.scratch import materialize

_MANIFEST_SCHEMA = "file string, n_records long"
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_HEADER = "Page-ID"
_BLANK_LINE = b"\r\n\r\n"
_BYTES_PER_RANGE = 4 << 20
_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 16 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _serialize_record(page: dict, url: str, crawled_at: datetime) -> bytes:
    is_revisit = page["original_id"] is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original_id"], page["digest"]) if is_revisit else None
        ),
        _PAGE_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _index_key(url: str) -> str:
    """Build the SURT-style sort key for an index line: the reversed host labels, then the rest of the URL."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _write_package(
    sink: pa.NativeFile, pages: Iterator[dict], crawled_at: datetime, package_bytes: int
) -> int:
    """Write pages until the WARC member reaches `package_bytes`, and return the number written."""
    index_lines = []
    warc_size = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(sink, "w") as package:
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as warc:
            for page in pages:
                url = quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
                record = gzip.compress(
                    _serialize_record(page, url, crawled_at), 3, mtime=0
                )
                location = {
                    "filename": _WARC_MEMBER.partition("/")[2],
                    "offset": warc_size,
                    "length": len(record),
                }
                entry = json.dumps(
                    {"url": url, "digest": f"sha1:{page['digest']}", **location}
                )
                index_lines.append(
                    f"{_index_key(url)} {crawled_at:%Y%m%d%H%M%S} {entry}\n"
                )
                checksum.update(record)
                warc_size += warc.write(record)
                if warc_size >= package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, 3)
        members = [
            (_WARC_MEMBER, checksum, warc_size),
            (_INDEX_MEMBER, hashlib.sha256(index), len(index)),
        ]
        resources = [
            {
                "name": path.partition("/")[2],
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": length,
            }
            for path, digest, length in members
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def write_web_archives(
    pages: DataFrame,
    folder: Location,
    revisit_bytes: int = 1000,
    crawled_at: datetime | None = None,
    package_bytes: int = 1 << 28,
) -> None:
    """Write one WARC record per `(page_id, url, html)` row into packages under `folder`.

    Identical payloads of at least `revisit_bytes` are deduplicated: the largest `page_id` gets the response record and
    the others get revisit records that refer to it. Null HTML becomes an empty payload, a null or empty URL becomes
    `about:blank`, and characters not allowed in a header are percent-encoded. Rows with a null id are always responses.
    Duplicate rows are all written. Other columns are ignored.
    """
    path, crawled_at = folder.uri, (crawled_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Batches) -> Batches:
        slices = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        pending_pages = chain.from_iterable(
            batch_slice.to_pylist() for batch_slice in slices
        )
        for first_page in pending_pages:
            name = unique_filename("pages", "wacz")
            with create_file(path, name) as sink:
                num_records = _write_package(
                    sink, chain([first_page], pending_pages), crawled_at, package_bytes
                )
            yield pa.record_batch({"file": [name], "n_records": [num_records]})

    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    payload_groups = hashed_df.where(F.length("payload") >= revisit_bytes).groupBy(
        "content"
    )
    payload_groups = payload_groups.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    originals_df = materialize(
        payload_groups.where("first_id < last_id").select("content", "last_id"),
        "originals",
    )
    original_id = when(col("page_id") < col("last_id"), col("last_id")).alias(
        "original_id"
    )
    records_df = lookup_join(hashed_df, originals_df, ["content"])
    records_df = records_df.select(
        "page_id", "url", "payload", sha1("payload").alias("digest"), original_id
    )
    commit_manifest(records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder)


def list_committed_packages(folder: Location) -> DataFrame:
    """Return the URI of each `package` that `write_web_archives` committed under `folder`."""
    return read_manifest(folder, _MANIFEST_SCHEMA).select(
        concat(lit(f"{folder.uri}/"), "file").alias("package")
    )


def _read_index_entries(package: str) -> Iterator[dict]:
    with open_file(package) as file:
        members = {member.name: member for member in iter_zip_members(file)}
        indexes = [
            member
            for name, member in members.items()
            if name.startswith("indexes/") and ".cdx" in name
        ]
        if not indexes:
            raise ValueError(f"{package} has no index.")
        for line in chain.from_iterable(
            iter_member_lines(file, index) for index in indexes
        ):
            if not line.startswith(b"!"):
                entry = json.loads(line.split(b" ", 2)[2])
                warc = members[f"archive/{entry['filename']}"]
                offset, length = int(entry["offset"]), int(entry["length"])
                if warc.method != STORED or offset + length > warc.size:
                    raise ValueError(
                        f"{warc.name} in {package} is not stored as its index says."
                    )
                yield {
                    **entry,
                    "package": package,
                    "offset": warc.start + offset,
                    "length": length,
                }


def read_record_index(packages: DataFrame) -> DataFrame:
    """Return `(package, offset, length, url, digest)` for every record, reading only ZIP directories and indexes.

    Packages written by other tools are supported. Reading fails if a package is corrupt, has no index or applies ZIP
    compression to its WARC members.
    """

    def read_partition(batches: Batches) -> Batches:
        for package in chain.from_iterable(
            batch["package"].to_pylist() for batch in batches
        ):
            for entries in batched(_read_index_entries(package), 16 * _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(entries), _INDEX_SCHEMA)

    partitioned_df = (
        packages.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages.sparkSession))
    )
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def _parse_record(data: bytes) -> dict:
    header_bytes, _, body = (
        gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    ).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ValueError(
            "The index points to something that is not a whole WARC record."
        )
    block = body[: int(headers["content-length"])]
    page_id = headers.get(_PAGE_HEADER.lower())
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": None if page_id is None else int(page_id),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
    }


def batch_records(
    records: Iterable[dict], max_bytes: int = _BYTES_PER_BATCH
) -> Batches:
    """Batch records, flushing once their payloads reach `max_bytes`. Compressed sizes do not predict payload sizes."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"])
        if buffered_bytes >= max_bytes or len(buffer) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Return `(record_id, record_type, page_id, url, date, refers_to, payload)` for each row of a record index.

    `payload` is the raw body after the HTTP headers. It is empty for revisit records; see `resolve_revisits`.
    """

    def read_partition(batches: Batches) -> Batches:
        for package, package_batches in iter_sorted_groups(batches, "package"):
            with open_file(package) as file:
                spans = (
                    span
                    for batch in package_batches
                    for span in zip(
                        batch["length"].to_pylist(), batch["offset"].to_pylist()
                    )
                )
                yield from batch_records(
                    _parse_record(file.read_at(*span)) for span in spans
                )

    offset_bucket = expr(f"offset DIV {_BYTES_PER_RANGE}")
    ranges_df = index.select("package", "offset", "length").repartition(
        get_shuffle_partitions(index.sparkSession), "package", offset_bucket
    )
    return ranges_df.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Populate each revisit's `columns` from the response it refers to, and add that response's id as `original_id`.

    `columns` may be the payload or, more cheaply, values derived from it. They are null if the response is missing.
    """
    records = materialize(records, "records")
    revisits_df = records.where("record_type = 'revisit'").drop(*columns)
    originals_df = records.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_id"),
        *columns,
    )
    referenced_df = originals_df.join(
        revisits_df.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    non_revisits_df = records.where("record_type IS DISTINCT FROM 'revisit'")
    return non_revisits_df.unionByName(
        lookup_join(revisits_df, referenced_df, ["refers_to"]), allowMissingColumns=True
    )
