"""Register the stage tables in the Spark catalog for SQL access and per-stage summaries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweir.schemas import INPUT_TABLES
from tickweir.sources.tables import table_path
from tickweir.workspace import new_scratch_path

# Maps each stage table to the timestamp column recording when a row reached that stage.
STAGE_TABLES = {
    "feed_frames": "received_at",
    "topic_records": "appended_at",
    "trade_messages": "arrived_at",
    "trades": "traded_at",
}


def register_tables(spark: SparkSession, data_dir: str, database: str) -> None:
    """Register the stage tables as ``database.NAME``, skipping any that already exist."""
    if not spark.catalog.databaseExists(database):
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": database, "location": new_scratch_path(spark, "catalog")},
        )
    for name in STAGE_TABLES:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            path = table_path(data_dir, name)
            schema = StructType.fromDDL(INPUT_TABLES[name])
            spark.catalog.createTable(f"{database}.{name}", path, "parquet", schema)


def summarize_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and time range of each registered stage table."""
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})
    names = [row.tableName for row in tables.collect() if not row.isTemporary]
    summaries = [
        _summarize_table(spark, database, name)
        for name in names
        if name in STAGE_TABLES
    ]
    return reduce(DataFrame.union, summaries)


def _summarize_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    spark.catalog.refreshTable(f"{database}.{name}")
    return spark.table(f"{database}.{name}").agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(STAGE_TABLES[name]).alias("oldest_at"),
        F.max(STAGE_TABLES[name]).alias("newest_at"),
    )
