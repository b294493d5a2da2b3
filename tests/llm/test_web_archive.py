"""All pages and records in this module are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.llm.corpus import sorted_tuples, with_conflicting_columns
from tickweir.llm import queries, warc
from tickweir.llm.web_archive import WebArchive
from tickweir.session import tuned

FETCHED_AT = datetime(2024, 3, 1, tzinfo=UTC)
PAGES = [
    (5, "https://example.org/a", "<p>é😀</p>"),
    (2, "https://example.org/b\r\nWARC-Type: forged", "<p>é😀</p>"),
    (None, None, "<p>é😀</p>"),
    (3, None, None),
    (4, "https://example.org/d", ""),
    *[(6, "https://example.org/e", "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n")]
    * 2,
    (7, "https://example.org/f", "long " * 1_000_000),
]


def make_pages_df(spark, rows=PAGES):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_external_record(content_type, block):
    header = b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-type: %s\r\ncontent-length:%d\r\n\r\n"
    return header % (content_type, len(block)) + block + warc.RECORD_END


def test_report_matches_hashlib_reference(spark, work, sample_dir):
    sample_rows = queries.read_corpus_table(spark, sample_dir, "pages").collect()
    rows = PAGES + [(100 + page_id, url, html) for page_id, url, html in sample_rows]
    make_pages_df(spark, rows).write.parquet(f"{work}/pages.parquet")
    original_ids, expected = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        dedup_fields = (
            ("revisit", original_ids[payload])
            if payload in original_ids
            else ("response", None)
        )
        original_ids.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *dedup_fields))
    assert sorted_tuples(
        queries.archived_pages(spark, work).collect()
    ) == sorted_tuples(expected)


def test_read_spreads_skewed_payload_across_partitions(spark, work):
    archive = WebArchive(spark, f"{work}/archive")
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "id page_id", "'' url", "'gone' html"
    )
    archive.write_pages(duplicates_df, FETCHED_AT)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with tuned(spark, settings):
        partition_sizes = [
            n
            for _, n in archive.read().groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 4000


def test_deduplicates_payloads_and_round_trips_through_warc_files(spark, work):
    archive = WebArchive(spark, f"{work}/archive")
    archive.write_pages(make_pages_df(spark), FETCHED_AT, revisit_from=1)
    assert spark.read.parquet(f"{work}/archive/payloads").count() == 4
    header_names = {
        "kind": "warc-type",
        "id": "WARC-Record-ID",
        "original": "WARC-Refers-To",
    }
    fields = {
        column: warc.get_header_field("head", name)
        for column, name in header_names.items()
    }
    records = {row.id: row for row in archive.read().withColumns(fields).collect()}
    assert (
        sorted(row.kind for row in records.values())
        == ["response"] * 5 + ["revisit"] * 3
    )
    for row in records.values():
        assert row.payload == records[row.original or row.id].payload

    warc.write_warc_files(archive.read(), f"{work}/files")
    parsed = warc.read_warc_files(spark, f"{work}/files").collect()
    expected = [
        (r.head, r.payload if r.kind == "response" else b"") for r in records.values()
    ]
    assert sorted_tuples(parsed) == sorted_tuples(expected)
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write_pages(make_pages_df(spark), FETCHED_AT)


def test_external_records_round_trip_byte_for_byte(spark, work):
    binary = bytes(range(256))
    records = [
        make_external_record(
            b"application/http", b"HTTP/1.0 200 OK\r\nX:  \xff\r\n\r\n" + binary
        ),
        make_external_record(b"image/png", binary),
        make_external_record(b"text/plain", b""),
    ]
    Path(work, "plain.warc").write_bytes(b"".join(records))
    Path(work, "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = WebArchive(spark, f"{work}/archive")
    archive.write_records(warc.read_warc_files(spark, f"{work}/*.warc*"))
    assert sorted(row.record for row in archive.read().collect()) == sorted(records * 2)
    assert spark.read.parquet(f"{work}/archive/payloads").count() == 2

    warc.write_warc_files(
        archive.read().coalesce(1).sortWithinPartitions("record"), f"{work}/out"
    )
    (part_file,) = Path(work, "out").glob("part-*")
    assert part_file.read_bytes() == b"".join(sorted(records * 2))


@pytest.mark.parametrize("fault", ["damaged", "missing"])
def test_read_raises_on_corrupt_or_missing_payload(spark, work, fault):
    WebArchive(spark, f"{work}/good").write_pages(
        make_pages_df(spark, PAGES[:1]), FETCHED_AT
    )
    payloads_df = spark.read.parquet(f"{work}/good/payloads").withColumn(
        "payload", F.lit(b"other")
    )
    payloads_df.limit(int(fault == "damaged")).write.parquet(f"{work}/bad/payloads")
    spark.read.parquet(f"{work}/good/heads").write.parquet(f"{work}/bad/heads")
    with pytest.raises(SparkRuntimeException, match=f"{fault} payload"):
        WebArchive(spark, f"{work}/bad").read().select("head").collect()


@pytest.mark.parametrize("cut", [slice(1, None), slice(20), slice(-6)])
def test_parser_rejects_malformed_record(cut):
    with pytest.raises(ValueError, match="before byte"):
        list(
            warc.parse_records(
                io.BytesIO(make_external_record(b"text/plain", b"abc")[cut]), "file"
            )
        )
