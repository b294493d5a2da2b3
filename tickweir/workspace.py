"""Helpers for storing intermediate results so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweir.session import PARQUET_OPTIONS, tuned


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickweir-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, grouped by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/tickweir/{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage, so an expensive result is computed once even if it is reused. It also
    gives Spark accurate size statistics, so a join broadcasts the result only if it is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with tuned(spark):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield ``submit(action, *args)``, which runs independent Spark actions concurrently.

    On exit, wait for all actions to finish and raise the first failure in submission order.
    """
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args) -> None:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))

        yield submit
    for future in futures:
        future.result()
