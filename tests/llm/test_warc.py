"""Tests for WARC round trips and the data source's filter pushdown and column pruning.

All records are synthetic, and some are deliberately corrupted.
"""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from claimlake.llm import queries
from claimlake.llm.warc_format import CorruptArchiveError, encode_record, gzip_member
from claimlake.llm.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from claimlake.llm.web_archive import archive_pages, read_pages
from claimlake.operators.dedup import MAX_BROADCAST_KEYS_SETTING
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_type, uri, status=200, payload=b"body"):
    headers = [
        ("warc-type", record_type),
        ("WARC-Target-URI", uri),
        ("Content-Type", "application/http"),
    ]
    block = b"HTTP/1.1 %d x\r\ncontent-TYPE: text/html;\r\n a=b\r\n\r\n%s" % (
        status,
        payload,
    )
    return encode_record([header for header in headers if header[1]], block)


WARC_RECORDS = [
    encode_record([("WARC-Type", "warcinfo")], b"software: none"),
    record(
        "response",
        "http://a.example/1",
        payload=record("response", "http://nested.example"),
    ),
    record("response", "http://b.example/2", 404),
    record("request", "http://a.example/3"),
    record("response", None, payload=b""),
]


def read_partitions_locally(path, *filters, columns=SCHEMA, **options):
    reader = WarcReader(StructType.fromDDL(columns), {"path": str(path), **options})
    assert list(reader.pushFilters(list(filters))) == []
    partitions = map(reader.read, reader.partitions())
    return [
        [row for batch in batches for row in batch.to_pylist()]
        for batches in partitions
    ]


def test_sample_pages_round_trip_with_digests(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    max_id_by_html = {page["html"]: page["page_id"] for page in pages}
    expected = [
        {
            "page_id": page["page_id"],
            "payload_bytes": len(payload := page["html"].encode()),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": (
                "response"
                if max_id_by_html[page["html"]] == page["page_id"]
                else "revisit"
            ),
            "refers_to": (
                None
                if max_id_by_html[page["html"]] == page["page_id"]
                else max_id_by_html[page["html"]]
            ),
        }
        for page in pages
    ]
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)


@pytest.mark.parametrize(("broadcast_keys", "min_bytes"), [(0, 0), (1000, 1)])
def test_deduplicates_identical_payloads(
    spark, configure, tmp_path, broadcast_keys, min_bytes
):
    configure(MAX_BROADCAST_KEYS_SETTING, broadcast_keys)
    long_text = generate_text(0, 300_000)
    nested_record = WARC_RECORDS[1].decode()
    html_rows = [
        (1, "é\r\n"),
        (9, "é\r\n"),
        (9, "é\r\n"),
        (None, "é\r\n"),
        (2, None),
        (3, ""),
    ]
    html_rows += [(4, long_text), (5, nested_record)]
    pages = table(
        spark,
        [(n, "u\r\nWARC-Type: x" if n else None, h) for n, h in html_rows],
        PAGE_SCHEMA,
    )
    conflicting_df = with_conflicting_columns(
        pages, "payload digest original record_type"
    )
    archive_pages(
        conflicting_df, str(tmp_path), min_bytes, datetime(2020, 1, 2, tzinfo=UTC)
    )
    refers_to = {1: 9, None: 9, 2: None if min_bytes else 3}
    expected = [
        {
            "page_id": page_id,
            "url": "u%0D%0AWARC-Type: x" if page_id else None,
            "record_type": "revisit" if refers_to.get(page_id) else "response",
            "refers_to": refers_to.get(page_id),
            "payload": (html or "").encode(),
        }
        for page_id, html in html_rows
    ]
    assert_same_rows(read_pages(spark, str(tmp_path)), expected)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count("é\r\n".encode()) == 2
    assert archive_bytes.count(b"WARC-Date: 2020-01-02T00:00:00Z\r\n") == len(html_rows)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/archive")
    assert read_pages(spark, f"{tmp_path}/archive").count() == 0


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("plain.warc", b"".join(WARC_RECORDS)),
        ("stating_lengths.warc.gz", b"".join(map(gzip_member, WARC_RECORDS))),
        ("one_member_each.warc.gz", b"".join(map(gzip.compress, WARC_RECORDS))),
        ("one_member.warc.gz", gzip.compress(b"".join(WARC_RECORDS))),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reads_each_compression_layout_and_detects_truncation(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_bytes(content)
    [rows] = read_partitions_locally(tmp_path)
    assert [row["http_status"] for row in rows] == [None, 200, 404, 200, 200]
    assert rows[1]["payload"] == record("response", "http://nested.example")
    assert rows[1]["http_content_type"] == "text/html; a=b"
    assert read_partitions_locally(
        tmp_path / name, ds.EqualTo(("record_type",), "request")
    ) == [[rows[3]]]

    (tmp_path / name).write_bytes(content[:-12])
    with pytest.raises(CorruptArchiveError, match=name):
        read_partitions_locally(tmp_path)
    [recovered_rows] = read_partitions_locally(tmp_path, on_error="report")
    assert recovered_rows[:3] == rows[:3] and recovered_rows[-1]["error"]


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = bytearray(
        gzip_member(record("response", "u", 404, generate_text(0, 50_000).encode()))
    )
    corrupt_member[-2000:-1000] = b"\xff" * 1000
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + gzip_member(WARC_RECORDS[3]))
    with pytest.raises(CorruptArchiveError):
        read_partitions_locally(tmp_path)
    assert (
        len(
            read_partitions_locally(tmp_path, ds.EqualTo(("record_type",), "request"))[
                0
            ]
        )
        == 1
    )
    assert (
        len(read_partitions_locally(tmp_path, ds.LessThan(("http_status",), 400))[0])
        == 1
    )
    assert len(read_partitions_locally(tmp_path, columns="target_uri string")[0]) == 2


def test_pushed_filters_match_spark_and_do_not_leak_across_queries(
    spark, tmp_path, capsys
):
    (tmp_path / "a.warc").write_bytes(b"".join(WARC_RECORDS))
    source_df = read_warc(spark, str(tmp_path)).drop("headers")
    in_memory_df = spark.createDataFrame(source_df.toArrow())
    for condition in (
        "record_type IN ('response', 'warcinfo') AND NOT startswith(target_uri, 'http://b')",
        "http_status != 200 AND content_length > 10 AND length(payload) = 4",
        "target_uri IS NULL AND (http_status = 200 OR record_type = 'request')",
    ):
        assert_same_rows(source_df.filter(condition), in_memory_df.filter(condition))
    assert source_df.count() == len(WARC_RECORDS)
    source_df.filter("record_type = 'request'").explain("formatted")
    assert "Filter" not in capsys.readouterr().out.split("\n\n")[0]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_partitioning_splits_large_files_and_combines_small_files(
    spark, tmp_path, compression
):
    records = spark.range(300, numPartitions=1).selectExpr(
        "'resource' AS record_type",
        "string(id) AS record_id",
        "binary(string(id)) AS payload",
    )
    write_warc(
        records,
        str(tmp_path),
        compression=compression,
        file_bytes=15_000,
        cut_bytes=900,
    )
    file_count = len(list(tmp_path.glob("*.cuts")))
    partitions = read_partitions_locally(tmp_path, partition_bytes="2000")
    assert (
        1 == len(read_partitions_locally(tmp_path)) < file_count < len(partitions) / 4
    )
    assert sorted(
        int(row["payload"]) for partition in partitions for row in partition
    ) == list(range(300))
    assert (
        len(
            collect_rows(
                read_warc(spark, str(tmp_path), ["record_id"], partition_bytes=9000)
            )
        )
        == 300
    )


def test_failed_write_commits_no_records(spark, tmp_path):
    records = spark.range(2, numPartitions=2).selectExpr(
        "IF(id = 1, '漢', '') AS http_head"
    )
    with pytest.raises(PythonException):
        write_warc(records, str(tmp_path))
    assert read_partitions_locally(tmp_path) == [[]]


def test_discovers_archives_by_extension_and_detects_compression_from_content(tmp_path):
    compressed = gzip.compress(WARC_RECORDS[2])
    archives = {
        "a.warc.wet.gz": compressed,
        "b.wat": WARC_RECORDS[2],
        "c.WARC": compressed,
    }
    archives["d.warc.gz"] = WARC_RECORDS[2]
    for name, content in {
        **archives,
        "download": compressed,
        "notes.txt": b"no archive",
    }.items():
        (tmp_path / name).write_bytes(content)
    [rows] = read_partitions_locally(tmp_path)
    assert [row["file"] for row in rows] == [str(tmp_path / name) for name in archives]
    [[explicit_path_row]] = read_partitions_locally(tmp_path / "download")
    assert {row["payload"] for row in [*rows, explicit_path_row]} == {b"body"}
    with pytest.raises(CorruptArchiveError):
        read_partitions_locally(tmp_path / "notes.txt")
