"""The `warc` Spark data source, for directories of web archives on any filesystem that pyarrow supports.

Input partitions consist of whole files, or byte-range splits of very large ones. Filters on header columns are
pushed down, so the content blocks of non-matching records are never decoded. Options:

- `extra_headers`: comma-separated names of additional headers to expose as columns (`Page-ID` becomes `page_id`)
- `payloads`: `false` leaves `http_head` and `payload` null and skips every block
- `on_damage`: `fail` (default) fails the job on a corrupt file. `report` keeps the records before the corruption,
  then ends that file with a row containing only `file` and an extra `damage` column with the error and its offset
- `partition_bytes`: small files are packed into one partition up to this size
- `split_bytes`: larger files are read in splits of this size (default 2 GiB), unless `on_damage` is `report`. If a
  split boundary falls inside a payload that is itself an archive, the job fails and needs a larger value
- `file_bytes`, `level`: the size at which the writer rolls over to a new file, and the gzip compression level

Spark 4.1 shares pushed filters across all uses of a loaded DataFrame, so reload for each filter, or use
`cartlake.llm.warc.read_records`, whose result is safe to reuse.

Writes take the same columns and are append-only. Output files stay hidden until the job commits.
"""

import io
import operator
import os
import zlib
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake.llm.warc_format import RecordReader, format_record, split_http

# Maps column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, values: value in values or (None if None in values else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

_PARTITION_BYTES = 32 << 20
_SPLIT_BYTES = 2 << 30
_FILE_BYTES = 128 << 20
# Estimated cost of opening a file, in equivalent bytes read.
_OPEN_COST = 4 << 20
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20


class WarcDataSource(ds.DataSource):
    """Exposes each WARC record as a row: header columns, a map of all `headers`, `http_head`, `payload` and `file`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        headers = (
            f"`{name}` {'long' if name == 'content_length' else 'string'}"
            for name in _header_columns(self.options)
        )
        columns = [
            *headers,
            "headers map<string, string>, http_head string, payload binary, file string",
        ]
        return ", ".join(
            [*columns, "damage string"]
            if _should_report_corruption(self.options)
            else columns
        )

    def reader(self, schema) -> ds.DataSourceReader:
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> ds.DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write in mode 'append'")
        return _WarcWriter(self.options)


@dataclass(frozen=True)
class _FileRange:
    path: str
    file_size: int
    start: int
    length: int


class WarcReader(ds.DataSourceReader):
    """Plans and reads the partitions of one scan."""

    def __init__(self, options: Mapping[str, str], schema: pa.Schema):
        self._options, self._schema = options, schema
        self._headers = {
            column: header.lower()
            for column, header in _header_columns(options).items()
        }
        self._filters = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            predicate for predicate in filters if self._can_decide(predicate)
        ]
        return [predicate for predicate in filters if not self._can_decide(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack file splits into input partitions, largest splits first."""
        max_bytes = int(self._options.get("partition_bytes", _PARTITION_BYTES))
        groups, group_bytes = [[]], 0
        for split in sorted(
            self._ranges(), key=lambda split: (-split.length, split.path, split.start)
        ):
            if groups[-1] and group_bytes + split.length > max_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.length + _OPEN_COST
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the records that match the pushed filters, in batches of bounded size."""
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _can_decide(self, predicate: ds.Filter) -> bool:
        if isinstance(predicate, ds.Not):
            return self._can_decide(predicate.child)
        is_supported = isinstance(
            predicate, (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, *_FILTER_OPERATORS)
        )
        return (
            is_supported
            and len(predicate.attribute) == 1
            and predicate.attribute[0] in self._headers
        )

    def _ranges(self) -> Iterator[_FileRange]:
        """Yield file splits. Files stay whole in `report` mode, as a corrupt split can't validate the next's start."""
        split_bytes = int(self._options.get("split_bytes", _SPLIT_BYTES))
        if split_bytes < 1:
            raise ValueError("split_bytes must be at least 1")
        for file in _list_archives(self._options["path"]):
            step = (
                max(file.size, 1)
                if _should_report_corruption(self._options)
                else split_bytes
            )
            for start in range(0, file.size, step):
                yield _FileRange(
                    file.path, file.size, start, min(step, file.size - start)
                )

    def _records(self, split: _FileRange) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._options["path"])
        with io.BufferedReader(filesystem.open_input_file(split.path), 1 << 20) as file:
            try:
                yield from self._wanted(RecordReader(file, split.file_size), split)
            except (ValueError, zlib.error) as error:
                error_message = f"damaged before byte {file.tell()}: {error}"
                if not _should_report_corruption(self._options):
                    split_hint = (
                        "needs a larger split_bytes or "
                        if split.length < split.file_size
                        else ""
                    )
                    raise ValueError(
                        f"{split.path} {split_hint}is {error_message}"
                    ) from error
                error_row = dict.fromkeys(self._headers) | {
                    "file": split.path,
                    "damage": error_message,
                }
                if self._passes(error_row):
                    yield error_row

    def _passes(self, row: dict) -> bool:
        return all(_evaluate_filter(predicate, row) for predicate in self._filters)

    def _wanted(self, reader: RecordReader, split: _FileRange) -> Iterator[dict]:
        include_payloads = self._options.get("payloads", "true").lower() != "false"
        for headers in reader.headers_between(split.start, split.start + split.length):
            row = {
                column: headers.get(header) for column, header in self._headers.items()
            }
            row |= {
                "content_length": int(row["content_length"]),
                "headers": headers,
                "file": split.path,
            }
            matches_filters = self._passes(row)
            if not (matches_filters and include_payloads):
                reader.skip_block()
            elif (row["content_type"] or "").lower().startswith("application/http"):
                row["http_head"], row["payload"] = split_http(reader.read_block())
            else:
                row["payload"] = reader.read_block()
            if matches_filters:
                yield row


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class _WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files per task attempt. Only files from committed attempts are published."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._headers = _header_columns(options)
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self._level = int(options.get("level", 3))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self._path)
        filesystem.create_dir(folder)
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = (self._format(row) for rows in slices for row in rows.to_pylist())
        names = []
        for first_record in records:
            names.append(f"part-{uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{folder}/_{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, folder = _resolve_filesystem(self._path)
        filesystem.create_dir(folder)
        names = [name for message in messages for name in message.names]
        with ThreadPoolExecutor(32) as pool:
            list(
                pool.map(
                    lambda name: filesystem.move(
                        f"{folder}/_{name}", f"{folder}/{name}"
                    ),
                    names,
                )
            )

    def _format(self, row: dict) -> bytes:
        headers = {
            header: row[column]
            for column, header in self._headers.items()
            if row.get(column) is not None
        }
        head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode() + b"\r\n\r\n"
        )
        return format_record(headers, head + (row.get("payload") or b""), self._level)


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = filter(
        None, map(str.strip, options.get("extra_headers", "").split(","))
    )
    return HEADER_COLUMNS | {
        header.lower().replace("-", "_"): header for header in extra_headers
    }


def _should_report_corruption(options: Mapping[str, str]) -> bool:
    mode = options.get("on_damage", "fail").lower()
    if mode not in ("fail", "report"):
        raise ValueError(f"on_damage must be 'fail' or 'report', not {mode!r}")
    return mode == "report"


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a pyarrow filesystem and a path within it."""
    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(
            location.replace("s3a://", "s3://", 1).rstrip("/")
        )
    return fs.LocalFileSystem(), os.path.abspath(
        location.removeprefix("file://").removeprefix("file:")
    )


def _list_archives(location: str) -> list[fs.FileInfo]:
    """Return the file at `location`, or recursively list the archives under it, skipping hidden paths."""
    filesystem, path = _resolve_filesystem(location)
    if (path_info := filesystem.get_file_info(path)).is_file:
        return [path_info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    visible = (
        file
        for file in entries
        if not any(marker in file.path[len(path) :] for marker in ("/_", "/."))
    )
    return [
        file
        for file in visible
        if file.is_file
        and file.path.removesuffix(".gz").endswith((".warc", ".wet", ".wat"))
    ]
