"""Job output stores: indicators by symbol, trades by day, rollups, alerts and quarantine tables.

``lineage`` is the DDL for extra columns that identify a row's source, such as a message id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweir import schemas
from tickweir.functions import clock
from tickweir.sinks.table import Table

DAY_COLUMN = "day"
DIGEST_MARKER = "~"

_MAX_NAME_BYTES = 240
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INDICATORS_SCHEMA = (
    "price double, risk_score double, dynamic_threshold double, event_time timestamp"
)
_ALERTS_SCHEMA = (
    "symbol string, row_date string, window_start timestamp, alert_type string, "
    "risk_level string, description string"
)
_REJECTED_FRAMES_SCHEMA = (
    "frame_id bigint, received_at timestamp, outcome string, payload string"
)
_ROLLUPS_SCHEMA = (
    "symbol string, bucket_start timestamp, trade_count bigint, whale_count bigint, "
    "first_price double, last_price double, min_price double, max_price double, "
    "volatility double, volume double, buy_volume double, sell_volume double"
)


def safe_partition_value(value: Column) -> Column:
    """Return ``value`` if it is safe in a partition directory name, otherwise its digest.

    An empty value would be read back as null, and a very long one would fail the write.
    """
    is_safe = value.rlike(r"\A[\w\p{L}][\w\p{L}. -]*\z") & (
        F.octet_length(value) <= _MAX_NAME_BYTES
    )
    return F.when(is_safe, value).otherwise(
        F.concat(F.lit(DIGEST_MARKER), F.sha1(value))
    )


class IndicatorStore(Table):
    """Parquet table of risk indicators, partitioned as ``symbol=.../day=...``.

    The partition value may be hashed, so the data files also store the original symbol.
    """

    # Scores have high cardinality, so dictionary encoding is wasted work.
    options = {
        **Table.options,
        "parquet.enable.dictionary#risk_score": "false",
        "parquet.enable.dictionary#dynamic_threshold": "false",
    }

    def __init__(
        self, spark: SparkSession, path: str, lineage: str = "message_id bigint"
    ):
        super().__init__(
            spark,
            path,
            f"{lineage}, exact_symbol string, {_INDICATORS_SCHEMA}, symbol string, {DAY_COLUMN} date",
            {
                "symbol": safe_partition_value(F.col("symbol")),
                DAY_COLUMN: clock.utc_day("event_time"),
            },
            keys=StructType.fromDDL(lineage).names,
        )
        self.lineage = lineage

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "IndicatorStore":
        """Open the existing store at ``path``, inferring the lineage columns from its schema."""
        store = cls(spark, path)
        if store.folder.exists():
            stored_schema = (
                store.schema if store.is_empty() else spark.read.parquet(path).schema
            )
            for candidate in (store, cls(spark, path, schemas.RECORD_ID)):
                if set(candidate.schema.names) <= set(stored_schema.names):
                    return candidate
        raise ValueError(f"there is no indicator store at {path}")

    def mixes_days(self) -> bool:
        """Return whether the store has a null day partition, used for files spanning several days."""
        return bool(
            self.folder.glob(f"symbol=*/{DAY_COLUMN}={_NULL_PARTITION}", limit=1)
        )

    def read(self, symbols: Sequence[str] | None = None) -> DataFrame:
        """Read the indicators, optionally filtering to ``symbols`` with partition pruning."""
        df = super().read()
        if symbols is not None:
            partition_values = [
                safe_partition_value(F.lit(symbol)) for symbol in symbols
            ]
            df = df.filter(
                F.col("symbol").isin(partition_values)
                & F.col("exact_symbol").isin(*symbols)
            )
        return df.drop("symbol", DAY_COLUMN).withColumnRenamed("exact_symbol", "symbol")

    def partition_sizes(self) -> DataFrame:
        """Return the row count, data file count and total bytes per symbol."""
        file_metadata = self.read().select(
            "symbol", "_metadata.file_path", "_metadata.file_size"
        )
        return (
            file_metadata.groupBy(*file_metadata.columns)
            .count()
            .groupBy("symbol")
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("file_count"),
                F.sum("file_size").alias("total_bytes"),
            )
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return super()._as_stored(df.withColumn("exact_symbol", F.col("symbol")))


def daily_partitioned_table(
    spark: SparkSession, path: str, schema: str, time_column: str, lineage: str | None
) -> Table:
    """Return a Parquet table partitioned by the UTC day of ``time_column``.

    ``schema`` must already include the lineage columns.
    """
    keys = StructType.fromDDL(lineage).names if lineage else ()
    return Table(
        spark,
        path,
        f"{schema}, {DAY_COLUMN} date",
        {DAY_COLUMN: clock.utc_day(time_column)},
        keys,
    )


def trade_store(spark: SparkSession, path: str, lineage: str | None = None) -> Table:
    """Return the table of landed trades, partitioned by UTC day."""
    schema = f"{schemas.TRADES}, {lineage}" if lineage else schemas.TRADES
    return daily_partitioned_table(spark, path, schema, "traded_at", lineage)


def alert_store(
    spark: SparkSession, path: str, lineage: str = "message_id bigint"
) -> Table:
    """Return the alert table, partitioned by UTC day."""
    return daily_partitioned_table(
        spark, path, f"{lineage}, {_ALERTS_SCHEMA}", "window_start", lineage
    )


def rollup_store(spark: SparkSession, path: str) -> Table:
    """Return the panel rollup table, partitioned by bucket width and UTC day."""
    return Table(
        spark,
        path,
        f"{_ROLLUPS_SCHEMA}, bucket_width string, {DAY_COLUMN} date",
        {
            "bucket_width": F.col("bucket_width"),
            DAY_COLUMN: clock.utc_day("bucket_start"),
        },
    )


def frame_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for feed frames that ingest did not publish, with their outcome."""
    return Table(spark, path, _REJECTED_FRAMES_SCHEMA, keys=["frame_id"])


def ingest_quarantine(spark: SparkSession, path: str) -> Table:
    """Return a frame quarantine that also stores the topic, message and reason of rejected sends."""
    return Table(
        spark,
        path,
        f"{_REJECTED_FRAMES_SCHEMA}, topic string, reason string",
        keys=["frame_id"],
    )


def record_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for topic records rejected by a consumer, with the reason."""
    schema = f"{schemas.RECORD_ID}, reason string, payload string"
    return Table(spark, path, schema, keys=schemas.RECORD_ID_COLUMNS)
