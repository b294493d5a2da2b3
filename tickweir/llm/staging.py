"""Arrow batch sizing and materialization helpers for wide corpus rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickweir.session import tuned
from tickweir.workspace import new_scratch_path

# Small row groups bound a writer's memory, and let wide rows be split among many tasks.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# By default, files from a completed shuffle stay on disk until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    A task holds several off-heap copies of each batch. At Spark's default of 64 MB, they exceed
    the typical executor memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(4 << 20))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch directory and read it back.

    This truncates the lineage, keeps generated ids stable after an executor loss, and lets Spark
    clean up upstream shuffle files. Unlike ``workspace.materialize``, which is tuned for narrow
    rows, it keeps Spark's byte limit on Arrow batches.
    """
    return materialize_sequentially(df.sparkSession, [df], label)


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], label: str
) -> DataFrame:
    """Materialize the union of one or more ``dfs``, one at a time to limit shuffle disk usage."""
    path = new_scratch_path(spark, label)
    for df in dfs:
        with tuned(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**PARQUET_OPTIONS).parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)
