"""Write and read web archives packaged as ZIP files in the WACZ layout.

A package holds WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes
under ``indexes/``. Packages are read without extraction: the central directory and indexes are
first resolved to byte ranges. These are partitioned by package and offset, so many tasks can read
one large package in parallel, and they can be filtered first to read a subset of the records.

Tasks access files through ``pyarrow.fs``, which supports shared disks, HDFS and object stores.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    nullif,
    sha2,
    when,
)

from daytally.files import Location
from daytally.llm.warc import (
    Capture,
    decode_index_line,
    decode_record,
    encode_index_line,
    encode_record,
)
from daytally.llm.workspace import BROADCAST_ROWS, Workspace
from daytally.llm.zip_directory import (
    STORED,
    get_data_offset,
    read_central_directory,
    read_member,
)
from daytally.operators.skew import salted_join

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 1 << 30
# Records that start in the same block of this size are fetched with a single range read.
RANGE_BYTES = 1 << 20

_MAX_PACKAGE_RECORDS = 200_000
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_INDEX_EXTENSIONS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_RANGE_SCHEMA = "package string, archive string, offset bigint, length bigint"
_HEADERS = ("map<string,string>", pa.map_(pa.string(), pa.string()))
_TEXT = ("string", pa.string())
_NUMBER = ("bigint", pa.int64())
_RECORD_FIELDS = {
    "package": _TEXT,
    "offset": _NUMBER,
    "record_type": _TEXT,
    "url": _TEXT,
    "page_id": _NUMBER,
    "refers_to": _NUMBER,
    "payload_bytes": _NUMBER,
    "payload_digest": _TEXT,
    "payload": ("binary", pa.binary()),
    "warc_headers": _HEADERS,
    "http_headers": _HEADERS,
}


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Archive ``pages (page_id, url, html)`` in ``folder`` and return each ``package`` URI.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is written as a response and the others as revisits. Every row produces a record, including
    duplicates and rows with a null ID. Null HTML becomes empty, and a null URL ``about:blank``.

    The URIs are also saved as the ``packages`` table in the folder. This manifest is the source of
    truth, since failed or re-executed tasks may leave orphan files.
    """
    spark = pages.sparkSession
    output_dir = Location(pages.sparkSession, str(folder))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    originals = (
        captures.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    with Workspace(spark) as workspace:
        originals = workspace.save(originals.drop("copies"), "originals")
        # A digest is several times larger than an ID, so lower the broadcast threshold.
        if originals.count() <= BROADCAST_ROWS // 4:
            captures = captures.join(broadcast(originals), "payload_digest", "left")
        else:
            captures = salted_join(captures, originals, "payload_digest", "left")
        refers_to = nullif("original", "page_id")
        captures = captures.withColumns(
            {
                "refers_to": refers_to,
                "payload": when(refers_to.isNull(), col("payload")),
            }
        )
        output_dir.make_folder()
        write_partition = partial(
            _write_partition, output_dir.uri(), date, package_bytes, level
        )
        manifest = captures.select(*Capture._fields).mapInArrow(
            write_partition, "package string"
        )
        manifest.write.parquet((output_dir / "packages").path)
    return spark.read.schema(manifest.schema).parquet((output_dir / "packages").path)


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list ``package`` URIs under ``folder``, for use when there is no manifest."""
    files = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the ``archive``, ``offset`` and ``length`` of every indexed record per ``package``.

    Offsets are relative to the start of the package. Null and duplicate URIs are dropped. The job
    fails if a package is corrupt, has no index or contains ZIP-compressed archives.
    """
    package_uris = packages.select("package").dropna().distinct()
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return package_uris.repartition(num_partitions, "package").mapInArrow(
        _locate_partition_records, _RANGE_SCHEMA
    )


def read_records(
    ranges: DataFrame, columns: Iterable[str] = tuple(_RECORD_FIELDS)
) -> DataFrame:
    """Fetch and decode the record at each distinct byte range from :func:`locate_records`.

    ``columns`` selects from ``package``, ``offset`` and the fields returned by
    :func:`daytally.llm.warc.decode_record`. A corrupt record fails the job with its package URI.
    """
    fields = {name: _RECORD_FIELDS[name] for name in columns}
    schema = pa.schema([(name, arrow_type) for name, (_, arrow_type) in fields.items()])
    # These rows are small but expensive to process, so Spark must not coalesce their partitions.
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_index = floor(col("offset") / RANGE_BYTES).alias("stretch")
    return (
        ranges.select("package", block_index, "offset", "length")
        .dropna()
        .repartition(num_partitions, "package", "stretch")
        .distinct()
        .sortWithinPartitions("package", "offset")
        .mapInArrow(
            partial(_fetch_records, schema),
            ", ".join(f"{n} {t}" for n, (t, _) in fields.items()),
        )
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def _write_partition(
    folder: str,
    date: str,
    package_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    captures = map(Capture._make, _iter_rows(batches))
    for first_capture in captures:
        uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
        file_system, path = FileSystem.from_uri(uri)
        with (
            file_system.open_output_stream(path, buffer_size=RANGE_BYTES) as stream,
            zipfile.ZipFile(stream, "w") as package,
        ):
            _fill_package(
                package, chain([first_capture], captures), date, package_bytes, level
            )
        yield pa.record_batch({"package": [uri]})


def _fill_package(
    package: zipfile.ZipFile,
    captures: Iterator[Capture],
    date: str,
    max_bytes: int,
    level: int,
) -> None:
    """Write captures until the size or record limit is reached or the iterator is exhausted."""
    index_lines, size, digest = [], 0, hashlib.sha256()
    with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
        for capture in captures:
            record = encode_record(capture, date, level)
            archive.write(record)
            digest.update(record)
            archive_name = posixpath.basename(_ARCHIVE)
            index_lines.append(
                encode_index_line(capture, date, archive_name, size, len(record))
            )
            size += len(record)
            if size >= max_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX, index)
    resources = [
        {
            "name": posixpath.basename(p),
            "path": p,
            "bytes": n,
            "hash": f"sha256:{h.hexdigest()}",
        }
        for p, n, h in (
            (_ARCHIVE, size, digest),
            (_INDEX, len(index), hashlib.sha256(index)),
        )
    ]
    descriptor = {"profile": "data-package", "created": date, "resources": resources}
    package.writestr("datapackage.json", json.dumps(descriptor))


@contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{uri}: {error}") from error


def _locate_partition_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (uri,) in _iter_rows(batches):
        with _open_package(uri) as file:
            for ranges in batched(_iter_indexed_ranges(file), 10_000):
                columns = [[uri] * len(ranges), *map(list, zip(*ranges))]
                yield pa.record_batch(
                    columns, names=["package", "archive", "offset", "length"]
                )


def _iter_indexed_ranges(file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
    members = read_central_directory(file)
    indexes = [member for member in members if member.name.endswith(_INDEX_EXTENSIONS)]
    archives = {}
    for member in members:
        if member.name.endswith((".warc", ".warc.gz")):
            if member.method != STORED:
                raise ValueError(
                    f"{member.name} is ZIP-compressed, so it cannot be read in ranges"
                )
            archives[member.name.removeprefix("archive/")] = member, get_data_offset(
                file, member
            )
    if archives and not indexes:
        raise ValueError("the package has no index")
    for index in indexes:
        chunks = read_member(file, index)
        lines = _iter_lines(
            _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
        )
        for name, offset, length in filter(None, map(decode_index_line, lines)):
            member, data_offset = archives.get(name.removeprefix("archive/"), (None, 0))
            if member is None or not 0 <= offset < offset + length <= member.length:
                raise ValueError(
                    f"{index.name} points outside the archives, at {name}:{offset}"
                )
            yield member.name, data_offset + offset, length


def _decompress_gzip(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch_records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri, package_rows in groupby(_iter_rows(batches), key=lambda row: row[0]):
        with _open_package(uri) as file:
            for _, block_rows in groupby(package_rows, key=lambda row: row[1]):
                ranges = [
                    (offset, offset + length) for _, _, offset, length in block_rows
                ]
                start, end = ranges[0][0], max(end for _, end in ranges)
                data = file.read_at(end - start, start)
                records = [
                    {
                        "package": uri,
                        "offset": lo,
                        **decode_record(data[lo - start : hi - start]),
                    }
                    for lo, hi in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, schema)
