"""Spark configuration. These settings affect performance and file layout, not results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # File sizes are skewed: a few symbols have large files and most have tiny ones. With the default
    # 4 MB open cost, tiny files would take up most tasks and the large ones would share one task.
    "spark.sql.files.openCostInBytes": "128k",
    # Rows sent to Python are narrow, and any lower limit triggers a size check after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Micro-batches are only cached for seconds, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Split skewed join partitions of high-volume symbols even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, partition discovery launches one task per symbol directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Jobs that accept arbitrarily late rows keep too much state for the default on-heap state store.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Row group size sets the granularity of file splits and data skipping.
PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "131072",
    "parquet.block.size": str(32 << 20),
}

_STARTUP_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_lock = threading.Lock()
_ref_counts: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()


def build_session(
    app_name: str = "tickweir", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and cluster config override ``TUNING_CONFIG``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def tuned(
    spark: SparkSession, defaults: Mapping[str, str] = TUNING_CONFIG
) -> Iterator[None]:
    """Temporarily apply any ``defaults`` that the user has not set.

    Settings are reference-counted, so ``with`` blocks may overlap across threads. A setting is
    unset when the last block using it exits.
    """
    with _lock:
        ref_counts = _ref_counts.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in defaults
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, defaults[key])
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _lock:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)
