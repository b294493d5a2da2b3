"""A content-addressed archive of WARC records.

The archive consists of two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by
their SHA-256 (``address``). ``heads`` stores the exact head of every record and the address of its
payload. Reading verifies each payload against its hash and joins the tables to reconstruct the
original records byte for byte.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.functions.columns import is_true
from tickweir.llm import warc
from tickweir.llm.staging import PARQUET_OPTIONS, materialize
from tickweir.llm.texts import text_or_empty
from tickweir.operators.joins import look_up

# WARC extension fields that link records to their source rows.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_SCHEMAS = {
    "heads": "head binary, address binary, holds_payload boolean",
    "payloads": "address binary, payload binary",
}


class WebArchive:
    """A write-once archive in the directory ``path``. A second write fails."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def write_records(self, records: DataFrame) -> None:
        """Write ``records`` (head, payload) unchanged, such as the output of ``read_warc_files``.

        Null payloads are treated as empty, and duplicate records are preserved.
        """
        records = records.select(
            "head", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        heads = records.select(
            "head", _content_hash(), F.lit(True).alias("holds_payload")
        )
        self._write(heads, records)

    def write_pages(
        self, pages: DataFrame, fetched_at: datetime, revisit_from: int = 0
    ) -> None:
        """Write one record per row of ``pages`` (page_id, url, html), encoding the html as UTF-8.

        Among pages with identical payloads of at least ``revisit_from`` bytes, the one with the
        smallest id becomes a response record. The others, including duplicates of that row, become
        revisit records that refer to it. Null ids sort last. Null html is treated as empty, a null
        id or url omits its header field, and other columns are ignored.
        """
        payload = text_or_empty("html").cast("binary").alias("payload")
        bodies = pages.select("page_id", "url", payload)
        page = F.struct(
            F.col("page_id").isNull().alias("is_null"),
            "page_id",
            "url",
            F.monotonically_increasing_id().alias("row"),
        )
        digests = bodies.select(
            page.alias("page"),
            _content_hash(),
            warc.payload_digest("payload").alias("digest"),
            F.length("payload").alias("size"),
        )
        digests = materialize(digests, "page-digests")
        originals = (
            digests.filter(F.col("size") >= revisit_from)
            .groupBy("address")
            .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
            .filter(F.col("pages") > 1)
        )
        flagged = look_up(
            digests, materialize(originals, "originals"), ["address"]
        ).withColumn(
            "holds_payload", ~is_true(F.col("original.row") != F.col("page.row"))
        )
        self._write(
            flagged.select(_page_head(fetched_at), "address", "holds_payload"), bodies
        )

    def read(self) -> DataFrame:
        """Return one row per record: head, record, payload, payload_bytes and payload_digest.

        The last three describe the stored payload or, for a revisit written by ``write_pages``, the
        payload it refers to. A corrupt or missing payload fails the job. Sizes and digests are
        computed before the join, so payload bytes are shuffled only if the query selects them.
        Records of a very common payload are spread across several tasks to mitigate skew.
        """
        hash_matches = _content_hash() == F.col("address")
        verified = self._table("payloads").filter(_require(hash_matches, "damaged"))
        payloads = verified.withColumns(
            {
                "payload_bytes": F.length("payload").cast("long"),
                "payload_digest": warc.payload_digest("payload"),
            }
        )
        # Payloads can be far larger in memory than on disk, so they must never be broadcast.
        joined = look_up(self._table("heads"), payloads, ["address"], fits=False)
        block = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
        return joined.filter(
            _require(F.col("payload_bytes").isNotNull(), "missing")
        ).select(
            "head",
            F.concat("head", block, F.lit(warc.RECORD_END)).alias("record"),
            "payload",
            "payload_bytes",
            "payload_digest",
        )

    def _write(self, heads: DataFrame, bodies: DataFrame) -> None:
        """Write deduplicated payloads first, so an interrupted write leaves no orphaned heads."""
        payloads = bodies.select(_content_hash(), "payload").dropDuplicates(["address"])
        for name, df in (("payloads", payloads), ("heads", heads)):
            df.write.options(**PARQUET_OPTIONS).parquet(f"{self._path}/{name}")

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[name]).parquet(f"{self._path}/{name}")


def _content_hash() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("address")


def _require(condition: Column, reason: str) -> Column:
    """Return a predicate that is true where ``condition`` holds and fails the job otherwise."""
    message = F.concat(F.lit(f"{reason} payload "), F.lower(F.hex("address")))
    return F.when(condition, True).otherwise(F.raise_error(message))


def _page_head(fetched_at: datetime) -> Column:
    date = F.lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = ~F.col("holds_payload")

    def build_record_id(page_col: str) -> Column:
        return warc.generate_record_id(
            F.struct(F.col(page_col).alias("page"), "digest", date.alias("date"))
        )

    http_header = warc.header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        PAGE_ID_FIELD: F.col("page.page_id"),
        REFERS_TO_PAGE_FIELD: F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return (
        F.concat(warc.header_block("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("head")
    )
