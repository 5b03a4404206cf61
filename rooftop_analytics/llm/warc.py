"""Write WARC archives, index them for random access, and read them in parallel.

An archive compressed as a single gzip stream is not splittable. ``normalise_archives`` decompresses it
once, recompresses each record as a separate gzip member, and stores the member offsets in a sidecar
index. Any task can then seek to any record.

Tasks stream the files through ``pyarrow.fs``, so the folders must be on a file system that it supports
(shared local, HDFS, S3 or GCS). Files are committed only when fully written, so tasks are safe to retry.
"""

import base64
import contextlib
import gzip
import io
import itertools
import json
import math
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    octet_length,
    sha1,
    struct,
    to_json,
    unhex,
    url_decode,
    zeroifnull,
)

from rooftop_analytics.filesystem import Folder, escape_glob, join, open_filesystem
from rooftop_analytics.llm import warc_format
from rooftop_analytics.llm.rows import sanitise_text
from rooftop_analytics.llm.words import iter_chunks, set_default_arrow_batch_size
from rooftop_analytics.operators.joins import lookup_join, sparse_lookup_join
from rooftop_analytics.workspace import checkpoint_with_metrics, materialize_to_parquet

PAGE_ID_FIELD = "Page-ID"
INDEX_SUFFIX = ".idx"

_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, target_uri string"
_RECORDS_SCHEMA = (
    "archive string, offset long, fields map<string, string>, payload binary"
)
_RECORD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    pa.binary(),
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 2**20
_GZIP_WBITS = 31


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    whole_file_gzip: bool = False,
    level: int = 6,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return ``n_records`` per ``archive``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the highest id is stored as a response and the rest as revisit records that refer to it.
    Each task writes one archive to ``folder``, which must be empty. Each record is a separate gzip member
    unless ``whole_file_gzip`` is set.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null ids sort
    lowest. Rows tied for the highest id are all stored as responses. Empty input produces no archives.
    Other columns are ignored.
    """
    set_default_arrow_batch_size(pages.sparkSession)
    folder = _require_empty_folder(pages.sparkSession, folder)
    records = (
        pages.select(
            "page_id",
            sanitise_text("url").alias("url"),
            sanitise_text("html").cast("binary").alias("payload"),
        )
        .withColumns(
            {"digest": unhex(sha1("payload")), "size": octet_length("payload")}
        )
        .withColumn(
            "record_key", unhex(md5(to_json(struct("page_id", "url", "digest"))))
        )
    )
    originals = (
        records.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(
            F.max(struct("page_id", "record_key")).alias("original"),
            count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
    )
    records = sparse_lookup_join(records, originals, ["digest", "size"]).selectExpr(
        "string(page_id) AS page_id",
        "url",
        "payload",
        "digest",
        "record_key",
        "if(original.page_id <=> page_id, NULL, original.record_key) AS original_key",
    )
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, folder, warc_date, whole_file_gzip, level)
    return materialize_to_parquet(
        records.mapInArrow(write_partition, "archive string, n_records long")
    )


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    level: int = 6,
    skip_damaged: bool = False,
) -> DataFrame:
    """Recompress each ``*.warc.gz`` under ``source`` into the empty folder ``target``, one gzip member per record.

    Record bytes are preserved regardless of the source's gzip member boundaries. Each archive gets a
    ``<name>.idx`` sidecar index with one JSON line per record. Memory use is independent of archive and
    record size. Returns one row per ``archive`` with its ``n_records`` and ``error``.

    An empty file produces an empty archive, and a source with no files produces no rows. A damaged archive
    fails the job or, with ``skip_damaged``, is reported in ``error``; nothing is written for it either way.
    """
    source_folder = Folder(spark, source)
    target = _require_empty_folder(spark, target)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = checkpoint_with_metrics(
        reader.load(escape_glob(source_folder.uri)).select("path")
    )
    normalise_partition = partial(
        _normalise_files, source_folder.uri, target, level, skip_damaged
    )
    partitioned = files.frame.repartitionByRange(max(files.rows, 1), "path")
    return materialize_to_parquet(
        partitioned.mapInArrow(
            normalise_partition, "archive string, n_records long, error string"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, type, id and URI from the indexes under ``folder``."""
    uri = Folder(spark, folder).uri
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", recursiveFileLookup=True
    )
    index = reader.json(escape_glob(uri), mode="FAILFAST")
    return index.select(
        concat(lit(f"{uri}/"), "file").alias("archive"), *index.columns[1:]
    )


def read_records(index: DataFrame, bytes_per_task: int = 64 * 2**20) -> DataFrame:
    """Read the records referenced by the output of ``read_index``. Filter the index to read a subset.

    Returns ``archive``, ``offset``, ``fields`` (keyed by lowercase name) and ``payload``. Records are
    range-partitioned by archive and offset, so a large archive is split across many tasks.
    """
    # By default Spark would size partitions by the index rows, which are much smaller than the records.
    locations = checkpoint_with_metrics(
        index.select("archive", "offset", "length"), n_bytes=zeroifnull(F.sum("length"))
    )
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(locations.metrics["n_bytes"] / bytes_per_task), n_cores)
    partitioned = locations.frame.repartitionByRange(
        n_tasks, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    return partitioned.mapInArrow(_fetch_records, _RECORDS_SCHEMA)


def get_page_id(fields: Column) -> Column:
    """Extract the page id that ``write_archives`` stored in a record's header, as a string."""
    return url_decode(fields[PAGE_ID_FIELD.lower()])


def summarise_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each page.

    Size and SHA-1 are computed from the payload as read. A revisit inherits both from the response it
    references, with that response's page id as ``refers_to``; all three are null if the response is missing.
    """
    fields = col("fields")
    summaries = materialize_to_parquet(
        records.select(
            get_page_id(fields).alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = summaries.filter("record_type = 'response'")
    revisits = summaries.filter("record_type = 'revisit'")
    referenced_responses = (
        responses.join(revisits.select("response").distinct(), "response")
        .selectExpr(
            "response", "payload_bytes", "payload_digest", "page_id AS refers_to"
        )
        .distinct()
    )
    resolved_revisits = lookup_join(
        revisits.drop("payload_bytes", "payload_digest"),
        referenced_responses,
        ["response"],
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )


def _require_empty_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.names("[!_.]*"):
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri


@contextlib.contextmanager
def _open_atomic(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it to ``uri`` on success."""
    fs, path = open_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            yield file
    except Exception:
        with contextlib.suppress(OSError):
            fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _write_archive(
    folder: str,
    date: str,
    whole_file_gzip: bool,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_chunks(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    archive = join(folder, f"part-{TaskContext.get().partitionId():06d}.warc.gz")
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    n_records = 0
    with _open_atomic(archive) as file:
        for page in itertools.chain([first_page], pages):
            record = _encode_page_record(date, **page)
            file.write(
                compressor.compress(record)
                if whole_file_gzip
                else zlib.compress(record, level, _GZIP_WBITS)
            )
            n_records += 1
        if whole_file_gzip:
            file.write(compressor.flush())
    yield pa.record_batch({"archive": [archive], "n_records": [n_records]})


def _encode_page_record(
    date: str,
    page_id: str | None,
    url: str,
    payload: bytes,
    digest: bytes,
    record_key: bytes,
    original_key: bytes | None,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original_key else "response",
        "WARC-Record-ID": f"<{uuid.UUID(bytes=record_key, version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.escape_uri(url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Refers-To": original_key
        and f"<{uuid.UUID(bytes=original_key, version=3).urn}>",
        "WARC-Profile": original_key and _REVISIT_PROFILE,
        PAGE_ID_FIELD: page_id and quote(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_format.encode_record(
        fields, http_header.encode() + (b"" if original_key else payload)
    )


def _normalise_files(
    source: str,
    target: str,
    level: int,
    skip_damaged: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        relative_path = path.removeprefix(source).lstrip("/") or posixpath.basename(
            path
        )
        n_records, error = 0, None
        try:
            n_records = _normalise_file(path, target, relative_path, level)
        except (
            warc_format.DamagedArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as exc:
            if not skip_damaged:
                raise ValueError(f"{path} is damaged: {exc}") from exc
            error = str(exc)
        report = {
            "archive": [join(target, relative_path)],
            "n_records": [n_records],
            "error": pa.array([error], pa.string()),
        }
        yield pa.record_batch(report)


def _normalise_file(path: str, target: str, relative_path: str, level: int) -> int:
    """Recompress and index one archive, and return its record count.

    The index is committed last, so its presence means the archive is complete.
    """
    fs, fs_path = open_filesystem(path)
    n_records = offset = 0
    with (
        fs.open_input_stream(
            fs_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), _BUFFER_BYTES
        ) as stream,
        _open_atomic(join(target, relative_path + INDEX_SUFFIX)) as index,
        _open_atomic(join(target, relative_path)) as archive,
    ):
        while header := warc_format.read_header(stream):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            chunks = itertools.chain(
                [header.raw],
                warc_format.read_block(stream, header),
                [warc_format.RECORD_END],
            )
            length = sum(
                archive.write(compressor.compress(chunk)) for chunk in chunks
            ) + archive.write(compressor.flush())
            entry = {
                "file": relative_path,
                "offset": offset,
                "length": length,
                "record_type": header.fields.get("warc-type"),
                "record_id": header.fields.get("warc-record-id"),
                "target_uri": header.fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            n_records, offset = n_records + 1, offset + length
    return n_records


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [*map(pa.array, zip(*rows), _RECORD_TYPES)],
            ["archive", "offset", "fields", "payload"],
        )

    rows, n_bytes = [], 0
    locations = (
        location
        for batch in batches
        for location in zip(*(column.to_pylist() for column in batch.columns))
    )
    for archive, archive_locations in itertools.groupby(
        locations, key=lambda location: location[0]
    ):
        fs, path = open_filesystem(archive)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            for _, offset, length in archive_locations:
                file.seek(offset)
                record = io.BytesIO(zlib.decompress(file.read(length), _GZIP_WBITS))
                header = warc_format.read_header(record)
                payload = warc_format.extract_payload(
                    header, record.read(header.block_length)
                )
                rows.append((archive, offset, header.fields, payload))
                n_bytes += record.tell()
                if n_bytes >= 4 * _BUFFER_BYTES:
                    yield to_record_batch(rows)
                    rows, n_bytes = [], 0
    if rows:
        yield to_record_batch(rows)
