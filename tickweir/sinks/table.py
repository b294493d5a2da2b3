"""A partitioned file-based table with idempotent writes that can be retried after a failure.

Tables use Spark's standard directory layout and output committer, so any reader can load them.
As with Spark's file sink, a table supports only one writer at a time, unless it is partitioned
by ``BATCH``.
"""

import re
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweir.files import Folder, input_paths
from tickweir.operators.joins import broadcast_if_small
from tickweir.session import PARQUET_OPTIONS, tuned

# Column identifying the micro-batch that appended a row.
BATCH = "batch"

_VISIBLE_FILES_GLOB = "[!_.]*"
_STARTED_BATCHES_DIR = "_batches/begun"
_COMMITTED_BATCHES_DIR = "_batches/done"

_APPEND = {"mode": "append"}
_STATIC_OVERWRITE = {"mode": "overwrite", "partitionOverwriteMode": "static"}
_DYNAMIC_OVERWRITE = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch by its streaming query and batch number."""

    query: str
    number: int

    def __post_init__(self):
        if not re.fullmatch(r"[\w-]+", self.query):
            raise ValueError(
                f"{self.query!r} may hold only letters, digits, '_' and '-'"
            )

    def __str__(self) -> str:
        return f"{self.query}-{self.number:010d}"


class Table:
    """A table stored as files under ``path``. ``schema`` includes the partition columns.

    ``partitions`` maps each partition column to the expression that computes it. Writes do not
    repartition the data; use ``gathered`` if that produces too many small files.
    ``keys`` identify rows within a micro-batch; if omitted, all columns are compared.
    """

    file_format = "parquet"
    options: Mapping[str, str] = PARQUET_OPTIONS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partitions: Mapping[str, Column] | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitions = dict(partitions or {})
        self.keys = list(keys)
        self.folder = Folder(spark, path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def is_empty(self) -> bool:
        """Return whether the table has no data files or partitions yet."""
        return not self.folder.glob(_VISIBLE_FILES_GLOB, limit=1)

    def is_streamed(self) -> bool:
        """Return whether a streaming job has appended to the table."""
        return self.folder.has(_STARTED_BATCHES_DIR)

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id`` is the last batch committed by its query."""
        return self.folder.read_note(
            f"{_COMMITTED_BATCHES_DIR}/{batch_id.query}"
        ) == str(batch_id)

    def stream_progress(self) -> dict[str, str]:
        """Return the markers for each streaming job's last committed and last started batch."""
        markers = [
            marker
            for marker_dir in (_COMMITTED_BATCHES_DIR, _STARTED_BATCHES_DIR)
            for marker in self.folder.glob(f"{marker_dir}/*")
        ]
        return {marker: self.folder.read_note(marker) for marker in markers}

    def adopt_progress(self, progress: Mapping[str, str]) -> None:
        """Apply any newer ``stream_progress`` markers from a table whose rows were copied here."""
        for marker, batch_id in sorted(progress.items()):
            if batch_id > self.folder.read_note(marker):
                self.folder.write_note(marker, batch_id)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._load(self.schema)

    def with_stored_columns(self) -> "Table":
        """Return the table with any extra columns in its files, so a rewrite preserves them."""
        file_schema = self.spark.read.load(
            self.path, self.file_format, mergeSchema=True
        ).schema
        extra_fields = [
            field for field in file_schema if field.name not in self.schema.names
        ]
        schema = StructType([*extra_fields, *self.schema])
        return Table(self.spark, self.path, schema, self.partitions)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table."""
        self._require_own_layout()
        if not self.is_empty() and any(map(self.folder.contains, input_paths(df))):
            raise ValueError(
                f"{self.path} is the input, so it cannot be the output too"
            )
        self._write(self._as_stored(df), _STATIC_OVERWRITE)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(self._as_stored(df), _APPEND)

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append the rows of ``df`` whose ``key`` is not already in the table."""
        self.create()
        self.append(df.join(self.read(), key, "left_anti"))

    def append_once(self, df: DataFrame, batch_id: BatchId) -> bool:
        """Append a micro-batch idempotently. A retry writes only the missing rows.

        Existing files are never modified, so downstream streams also see each row exactly once. In
        a table partitioned by ``BATCH``, each partition of a batch is committed atomically.
        Returns whether ``df`` was evaluated.
        """
        if self.holds(batch_id):
            return False
        batch_column = {BATCH: F.lit(str(batch_id))}
        df = self._as_stored(df.withColumns(batch_column)).withColumns(batch_column)
        if self.folder.read_note(f"{_STARTED_BATCHES_DIR}/{batch_id.query}") == str(
            batch_id
        ):
            df = self._not_yet_stored(df, batch_id)
        else:
            self.folder.write_note(
                f"{_STARTED_BATCHES_DIR}/{batch_id.query}", str(batch_id)
            )
        self._write(df, _DYNAMIC_OVERWRITE if BATCH in self.partitions else _APPEND)
        self.folder.write_note(
            f"{_COMMITTED_BATCHES_DIR}/{batch_id.query}", str(batch_id)
        )
        return True

    def replace_partitions(self, df: DataFrame, column: str, values: Sequence) -> None:
        """Overwrite the partitions whose ``column`` is in ``values`` with ``df``.

        ``df`` may read from this table, since Spark replaces the partition directories only after
        all new files are written.
        """
        self._require_own_layout()
        self._require_whole_batches()
        if not values:
            return
        values_glob = "{" + ",".join(str(value) for value in values) + "}"
        pattern = "/".join(
            f"{n}={values_glob if n == column else '*'}" for n in self.partitions
        )
        partition_dirs = self.folder.glob(pattern)
        sample_files = {
            name: self.folder.glob(f"{name}/part-*", limit=1) for name in partition_dirs
        }
        df = self._as_stored(df)
        self._write(df, _DYNAMIC_OVERWRITE)

        # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
        empty_df = df.drop(*self.partitions).limit(0)
        for partition, files in sample_files.items():
            if any(map(self.folder.has, files)):
                empty_df.write.save(
                    f"{self.path}/{partition}", self.file_format, "overwrite"
                )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same ``keys``.

        The table must have a single partition column, determined by the keys. Only the partitions
        affected by ``df`` are read and rewritten.
        """
        ((column, partition_expr),) = self.partitions.items()
        partition_values = df.agg(F.collect_set(partition_expr)).first()[0]
        existing = self.read().filter(F.col(column).isin(partition_values))
        unchanged = existing.join(
            df, [existing[key].eqNullSafe(df[key]) for key in keys], "left_anti"
        )
        merged = df.unionByName(unchanged.select(*df.columns))
        self.replace_partitions(self.gathered(merged), column, partition_values)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition to avoid small files. Large partitions are split."""
        temp_columns = [f"_{name}" for name in self.partitions]
        keyed = df.withColumns(dict(zip(temp_columns, self.partitions.values())))
        return keyed.hint("rebalance", *temp_columns).drop(*temp_columns)

    def _not_yet_stored(self, df: DataFrame, batch_id: BatchId) -> DataFrame:
        if self.is_empty():
            return df
        existing = self._load(df.schema).filter(F.col(BATCH) == str(batch_id))
        if not self.keys:
            return df.exceptAll(existing.select(*df.columns))
        existing_keys = broadcast_if_small(existing.select(*self.keys).distinct())
        return df.join(existing_keys, self.keys, "anti")

    def _require_own_layout(self) -> None:
        """Validate the directory layout so a mistyped path cannot overwrite unrelated data."""
        prefix = f"{next(iter(self.partitions))}=" if self.partitions else "part-"
        if self.folder.is_file() or not all(
            n.startswith(prefix) for n in self.folder.glob(_VISIBLE_FILES_GLOB)
        ):
            raise ValueError(f"{self.path} holds something other than this table")

    def _require_whole_batches(self) -> None:
        """Raise if a batch is uncommitted, since retrying it would restore overwritten rows."""
        for marker in self.folder.glob(f"{_STARTED_BATCHES_DIR}/*"):
            started_batch = self.folder.read_note(marker)
            if started_batch and started_batch != self.folder.read_note(
                marker.replace(_STARTED_BATCHES_DIR, _COMMITTED_BATCHES_DIR)
            ):
                raise ValueError(
                    f"{self.path} has an unfinished batch; run its job again first"
                )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[self.partitions.get(n, F.col(n)).alias(n) for n in self.schema.names]
        )

    def _write(self, df: DataFrame, save_options: Mapping[str, str]) -> None:
        # Reusing an attempt ID would make the committer also publish files left by a failed write.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = df.write.partitionBy(*self.partitions).options(
            **attempt_options, **self.options
        )
        with tuned(df.sparkSession):
            writer.save(self.path, self.file_format, **save_options)

    def _load(self, schema: StructType) -> DataFrame:
        with tuned(self.spark):
            return self.spark.read.load(
                self.path, self.file_format, schema, **self.options
            )
