"""Topic archives: raw payloads stored as gzip-compressed text lines, partitioned by topic.

If a topic name is not a safe partition value, each of its lines is prefixed with the URL-encoded
topic and a tab.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.sinks.stores import DIGEST_MARKER, safe_partition_value

# Gzip files are not splittable, so limit their size.
GZIP_TEXT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}


def write_archive(records: DataFrame, path: str) -> None:
    """Append the payloads of ``records`` to the archive, replacing line breaks with spaces."""
    line = F.regexp_replace("payload", r"[\r\n]", " ")
    folder = F.col("folder")
    prefixed_line = F.concat_ws("\t", F.url_encode("topic"), line)
    lines = (
        records.filter(F.col("payload").isNotNull())
        .withColumn("folder", safe_partition_value(F.col("topic")))
        .select(
            folder,
            F.when(folder.startswith(DIGEST_MARKER), prefixed_line).otherwise(line),
        )
        .toDF("topic", "value")
    )
    writer = lines.hint("rebalance", "topic").write.mode("append").partitionBy("topic")
    writer.options(**GZIP_TEXT_OPTIONS).text(path)


def stream_archive(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the archive as a stream with ``topic`` and ``payload`` columns."""
    lines = (
        spark.readStream.schema("value string, topic string")
        .options(**options)
        .text(path)
    )
    has_topic_prefix = F.col("topic").startswith(DIGEST_MARKER)
    fields = F.split("value", "\t", 2)
    return lines.select(
        F.when(has_topic_prefix, F.url_decode(fields[0]))
        .otherwise(F.col("topic"))
        .alias("topic"),
        F.when(has_topic_prefix, fields[1]).otherwise(F.col("value")).alias("payload"),
    )
