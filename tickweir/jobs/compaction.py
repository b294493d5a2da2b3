"""Compaction of the small files that frequent commits leave in an indicator store.

A plain Parquet directory cannot swap files atomically, so readers could see duplicate or missing
rows. Compacted files are therefore written to a separate directory, and the source store is never
modified. Switch its readers and its streaming writer to the compacted copy, then delete the old
directory once it is no longer in use.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweir.operators.joins import look_up
from tickweir.sinks.stores import DAY_COLUMN, IndicatorStore
from tickweir.sinks.table import Table
from tickweir.workspace import new_scratch_path, materialize

TARGET_FILE_BYTES = 128 << 20

# Number of sample rows written to estimate the bytes per row in a large file.
_SAMPLE_ROWS = 131_072

_SOURCE_MARKER = "_compacted_from"
_PARTITION_COLUMNS = ("symbol", DAY_COLUMN)


def compact(
    spark: SparkSession,
    path: str,
    output: str,
    file_bytes: int = TARGET_FILE_BYTES,
    across_days: bool = False,
) -> IndicatorStore:
    """Copy the indicator store at ``path`` to ``output``, in files of up to about ``file_bytes``.

    Each run appends only the rows missing from the copy, matched on their lineage keys, so it is
    idempotent and resumes an interrupted run. A stream may keep appending during compaction: stop
    it afterwards, compact again, and restart it on ``output`` with its existing checkpoint.

    Day partitions are preserved by default. With ``across_days``, a low-volume symbol gets one file
    for multiple days; that file's ``day`` is null, and the copy can no longer be backfilled by day.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    store = IndicatorStore.existing(spark, path)
    compacted = IndicatorStore(spark, output, store.lineage)
    _register_source(compacted, store)
    # Read progress before listing files, so it never covers a batch missing from the copy.
    progress = store.stream_progress()
    if not store.is_empty():
        schema = store.with_stored_columns().schema
        source, target = (_as_raw_table(table, schema) for table in (store, compacted))
        df = source.read().withColumn("file", F.xxhash64("_metadata.file_path"))
        if not compacted.is_empty():
            df = df.join(target.read(), store.keys, "anti")
        rows_per_file = math.ceil(file_bytes / _estimate_bytes_per_row(source))
        target.append(_repartition_into_files(df, rows_per_file, across_days))
    compacted.adopt_progress(progress)
    return compacted


def build_report(store: IndicatorStore, compacted: IndicatorStore) -> DataFrame:
    """Summarize the compacted data per symbol, with file counts before and after compaction."""
    stats_df = (
        compacted.read()
        .groupBy("symbol")
        .agg(
            F.avg("price").alias("mean_price"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    files_before_df = store.partition_sizes().select(
        "symbol", F.col("file_count").alias("files_before")
    )
    return (
        stats_df.join(files_before_df, "symbol")
        .join(compacted.partition_sizes(), "symbol")
        .select(
            "symbol",
            "row_count",
            *stats_df.columns[1:],
            "files_before",
            F.col("file_count").alias("files_after"),
            F.col("total_bytes").alias("bytes_after"),
        )
    )


def _register_source(compacted: IndicatorStore, store: IndicatorStore) -> None:
    """Record or validate the copy's source path, so that a mistyped path cannot mix two stores."""
    source_path = store.folder.location()
    if store.folder.contains(compacted.folder.location()):
        raise ValueError(f"the copy must lie outside {store.path}")
    if compacted.is_empty():
        compacted.folder.write_note(_SOURCE_MARKER, source_path)
    elif compacted.folder.read_note(_SOURCE_MARKER) != source_path:
        raise ValueError(
            f"{compacted.path} holds something other than a copy of {store.path}"
        )


def _as_raw_table(store: Table, schema: StructType, path: str | None = None) -> Table:
    """Return a table at ``path`` (default: the store's) that keeps columns and partitions as is."""
    table = Table(
        store.spark,
        path or store.path,
        schema,
        {c: F.col(c) for c in _PARTITION_COLUMNS},
    )
    table.options = store.options
    return table


def _estimate_bytes_per_row(source: Table) -> float:
    """Estimate the bytes per row by writing a sample file.

    Small files are mostly Parquet footer, so their sizes would greatly inflate the estimate.
    """
    sample_table = _as_raw_table(
        source, source.schema, new_scratch_path(source.spark, "trial")
    )
    single_partition = {"symbol": F.lit("trial"), DAY_COLUMN: F.lit(None).cast("date")}
    sample_table.append(source.read().limit(_SAMPLE_ROWS).withColumns(single_partition))
    file_size, row_count = (
        sample_table.read().agg(F.max("_metadata.file_size"), F.count("*")).first()
    )
    return file_size / row_count if row_count else 1.0


def _repartition_into_files(
    df: DataFrame, rows_per_file: int, across_days: bool
) -> DataFrame:
    """Bin small files in event-time order and repartition so each bin is written as one file."""
    group_cols = ["symbol"] if across_days else list(_PARTITION_COLUMNS)
    file_stats_df = df.groupBy(*_PARTITION_COLUMNS, "file").agg(
        F.count("*").alias("rows"), F.min("event_time").alias("since")
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("since", "file")
    )
    binned_df = file_stats_df.withColumn(
        "run", F.floor((cumulative_rows - F.col("rows")) / rows_per_file)
    )
    bin_window = Window.partitionBy(*group_cols, "run")
    is_single_day = F.bool_and(F.col(DAY_COLUMN).isNotNull()).over(bin_window) & (
        F.min(DAY_COLUMN).over(bin_window) == F.max(DAY_COLUMN).over(bin_window)
    )
    plan_df = materialize(
        binned_df.withColumn("new_day", F.when(is_single_day, F.col(DAY_COLUMN))),
        "compaction",
    )

    # No group has more bins than there are tasks, so bins in the same group never share a task.
    total_rows = plan_df.agg(F.zeroifnull(F.sum("rows"))).first()[0]
    num_tasks = max(
        math.ceil(total_rows / rows_per_file),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    task_id = (
        F.pmod(F.hash(*group_cols) + F.col("run"), num_tasks).cast("int").alias("task")
    )
    return (
        look_up(df, plan_df.select("file", "new_day", task_id), ["file"])
        .withColumn(DAY_COLUMN, F.col("new_day"))
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(*_PARTITION_COLUMNS, "event_time")
    )
