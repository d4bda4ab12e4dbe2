import gzip
import hashlib
import io
import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from cartlake.llm import queries, warc
from cartlake.llm.warc_format import RecordReader, format_record, split_http
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    collect_sorted_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
RANDOM_BYTES = random.Random(1).randbytes(200_000)


def make_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


BLOCKS = [b"", RANDOM_BYTES, b"\r\n\r\nWARC/1.0\r\n\r\n", b"x" * 900, b"last"]
LAYOUTS = {
    "plain": b"".join(make_warc_record("resource", block) for block in BLOCKS),
    "one member": gzip.compress(
        b"".join(make_warc_record("resource", block) for block in BLOCKS)
    ),
    "members": b"".join(
        gzip.compress(make_warc_record("resource", block)) for block in BLOCKS
    ),
    "sized members": b"".join(
        format_record({"WARC-Type": "resource"}, block, 1) for block in BLOCKS
    ),
}


def read_blocks(data: bytes, indices) -> list[bytes]:
    reader = RecordReader(io.BytesIO(data), len(data))
    blocks = []
    for i, _ in enumerate(iter(reader.next_headers, None)):
        if i in indices:
            blocks.append(reader.read_block())
        else:
            reader.skip_block()
    return blocks


def expected_index(pages: list[tuple]) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        refers_to = (
            canonical_id if len(payload) >= 100 and canonical_id != page_id else None
        )
        record_type = "response" if refers_to is None else "revisit"
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    return sorted(rows, key=repr)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3, 4), (0, 2, 4), (1, 3), ()])
def test_records_can_be_read_or_skipped_in_every_layout(layout, wanted):
    assert read_blocks(LAYOUTS[layout], wanted) == [BLOCKS[i] for i in wanted]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(1,), ()])
def test_truncated_file_raises(layout, wanted):
    with pytest.raises(ValueError, match="ends within"):
        read_blocks(LAYOUTS[layout][:100_000], wanted)


def read_in_ranges(data: bytes, split_size: int, skip: bool = False) -> list[list]:
    blocks_per_split = []
    for start in range(0, len(data), split_size):
        reader = RecordReader(io.BytesIO(data), len(data))
        headers = reader.headers_between(start, min(start + split_size, len(data)))
        blocks_per_split.append(
            [reader.skip_block() if skip else reader.read_block() for _ in headers]
        )
    return blocks_per_split


ARCHIVE_BUILDERS = {
    "plain": lambda blocks: b"".join(
        make_warc_record("resource", block) for block in blocks
    ),
    "members": lambda blocks: b"".join(
        gzip.compress(make_warc_record("resource", block)) for block in blocks
    ),
    "sized members": lambda blocks: b"".join(
        format_record({}, block, 1) for block in blocks
    ),
    "shared members": lambda blocks: gzip.compress(
        b"".join(make_warc_record("resource", block) for block in blocks)
    ),
}


@pytest.mark.parametrize("packing", ARCHIVE_BUILDERS)
def test_reads_each_record_once_for_any_split_size(packing):
    blocks = [b"", RANDOM_BYTES[:90] + b"\x1f\x8b\x08", b"WARC/1.0\r\n\r\n", b"last"]
    data = ARCHIVE_BUILDERS[packing](blocks) * 2
    for split_size in range(1, len(data) + 2):
        assert sum(read_in_ranges(data, split_size), []) == blocks * 2
        assert (
            sum(map(len, read_in_ranges(data, split_size, skip=True)))
            == len(blocks) * 2
        )
    assert read_in_ranges(data, len(data) // 2) == [blocks, blocks]
    assert (
        sum(read_in_ranges(ARCHIVE_BUILDERS[packing](BLOCKS) * 2, 70_000), [])
        == BLOCKS * 2
    )


@pytest.mark.parametrize(
    "pack",
    [
        lambda block: make_warc_record("resource", block),
        lambda block: format_record({}, block, 0),
    ],
)
def test_split_boundary_before_nested_archive_raises(pack):
    nested_payload = RANDOM_BYTES[:2_000] + pack(b"inner")
    data = pack(nested_payload) + pack(b"next")
    assert read_in_ranges(data, len(data)) == [[nested_payload, b"next"]]
    with pytest.raises(ValueError, match="cannot be split"):
        read_in_ranges(data, 1_000)


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    blocks = [
        RANDOM_BYTES[start : start + 1_000]
        for start in range(0, len(RANDOM_BYTES), 1_000)
    ]
    (tmp_path / "large.warc.gz").write_bytes(ARCHIVE_BUILDERS["members"](blocks))
    (tmp_path / "empty.warc.gz").touch()
    records_df = warc.read_records(
        spark,
        tmp_path,
        "record_type = 'resource'",
        split_bytes=60_000,
        partition_bytes=1,
    )
    rows = records_df.select("payload", spark_partition_id().alias("task")).collect()
    assert sorted(bytes(row.payload) for row in rows) == sorted(blocks)
    assert len({row.task for row in rows}) == 4


def test_skipped_block_is_not_decompressed():
    # Deliberately zero out the middle of the first record's deflate stream.
    corrupted = bytearray(
        format_record({}, RANDOM_BYTES, 0) + format_record({}, b"fine", 1)
    )
    corrupted[50_000:150_000] = bytes(100_000)
    assert read_blocks(bytes(corrupted), {1}) == [b"fine"]
    with pytest.raises(zlib.error):
        read_blocks(bytes(corrupted), {0})


def test_read_block_verifies_checksum_before_returning():
    for length in range(8_050, 8_200):
        # Deliberately flip one bit of the payload.
        corrupted = bytearray(format_record({}, RANDOM_BYTES[:length], 0))
        corrupted[5_000] ^= 1
        reader = RecordReader(io.BytesIO(corrupted), len(corrupted))
        reader.next_headers()
        with pytest.raises(zlib.error):
            reader.read_block()


def test_decodes_chunked_transfer_encoding():
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked"
    assert split_http(
        headers + b"\r\n\r\n2;x\r\nab\r\nA\r\n0123456789\r\n0\r\n\r\n"
    ) == (headers.decode(), b"ab0123456789")
    assert split_http(headers + b"\r\n\r\n<p>\r\n")[1] == b"<p>\r\n"


def test_header_filter_pushdown_follows_sql_semantics(spark, tmp_path):
    uris = [None, "http://a.example/1", "http://b.example/2", "https://a.example/3"]
    for number, uri in enumerate(uris):
        headers = [f"WARC-Target-URI:\r\n {uri}"] * bool(uri) + [f"Number: {number}"]
        (tmp_path / f"{number}.warc").write_bytes(
            make_warc_record(
                "request" if number % 2 else "resource", b"x" * number, *headers
            )
        )
    (tmp_path / "_unfinished.warc").write_bytes(b"not an archive")
    cases = {
        "record_type = 'request' AND content_length > 1": [3],
        "NOT target_uri LIKE 'http:%'": [3],
        "target_uri LIKE '%a.example%' AND number IN ('1', '2')": [1],
        "target_uri IS NULL": [0],
        "NOT target_uri <=> 'http://a.example/1'": [0, 2, 3],
    }
    for condition, expected_numbers in cases.items():
        filtered_df = warc.read_records(
            spark, tmp_path, condition, extra_headers="Number"
        )
        assert "Filter " not in get_physical_plan(filtered_df)
        assert [
            row["payload"] for row in collect_sorted_rows(filtered_df, "number")
        ] == [b"x" * number for number in expected_numbers]
    records_df = warc.read_records(
        spark, tmp_path, extra_headers="Number", partition_bytes=5 << 20
    )
    assert (
        records_df.filter("number = '1'")
        .union(records_df.filter("number >= '2'"))
        .count()
        == 3
    )
    assert (
        records_df.count() == 4
        and records_df.select(spark_partition_id()).distinct().count() == 2
    )
    assert warc.read_records(spark, tmp_path, "length(payload) = 2").count() == 1
    assert {
        row.payload
        for row in warc.read_records(spark, tmp_path, payloads=False).collect()
    } == {None}


def test_edge_case_pages_round_trip(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, "é" * 50, "x" * 99, "\r\n\r\nWARC/1.1\r\n" * 20] * 3
    pages = [
        (-i, f"http://example.org/{i}\r\nWARC-Type: é", html)
        for i, html in enumerate(htmls)
    ]
    pages += [
        (None, None, "é" * 50),
        (None, None, "n" * 100),
        (7, None, "r" * 100),
        (7, None, "r" * 100),
        (8, "", "r" * 100),
    ]
    archive_dir = tmp_path / "web archives"
    warc.write_pages(
        with_conflicting_columns(
            spark.createDataFrame(pages, PAGES_SCHEMA), "record_id", "original"
        ),
        archive_dir,
    )
    index = warc.read_page_index(spark, archive_dir).drop("url").collect()
    assert sorted(map(tuple, index), key=repr) == expected_index(pages)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"y" * 70_000) == 1
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], PAGES_SCHEMA), tmp_path / "none")
    assert warc.read_page_index(spark, tmp_path / "none").collect() == []


def test_corpus_pages_round_trip(spark, corpus):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    ]
    index = queries.archived_pages(spark, corpus).drop("url").collect()
    assert sorted(map(tuple, index), key=repr) == expected_index(pages)


def test_corrupt_archive_raises_or_emits_error_row_after_valid_records(spark, tmp_path):
    # Deliberately corrupt inputs: two are truncated, one is not an archive, and one has an impossible Content-Length.
    archives = {
        "sound.warc": LAYOUTS["plain"],
        "cut.warc": LAYOUTS["plain"][:100_000],
        "cut.warc.gz": LAYOUTS["members"][:100_000],
        "noise.warc.gz": b"\x1f\x8b" + RANDOM_BYTES,
        "huge.warc": b"WARC/1.0\r\nContent-Length: " + b"9" * 30 + b"\r\n\r\n",
    }
    for name, data in archives.items():
        (tmp_path / name).write_bytes(data)
    with pytest.raises(Exception, match="is damaged before byte"):
        warc.read_records(spark, tmp_path).collect()

    results_by_file = {name: [] for name in archives}
    for row in warc.read_records(spark, tmp_path, on_damage="report").collect():
        results_by_file[row.file.rpartition("/")[2]].append(
            row.damage.split()[0] if row.damage else bytes(row.payload)
        )
    expected_truncated = [b"", "damaged"]
    expected_unreadable = ["damaged"]
    assert list(results_by_file.values()) == [
        BLOCKS,
        expected_truncated,
        expected_truncated,
        expected_unreadable,
        expected_unreadable,
    ]
    assert (
        warc.read_records(
            spark, tmp_path, "record_type = 'resource'", on_damage="report"
        ).count()
        == len(BLOCKS) + 2
    )
