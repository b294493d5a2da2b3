"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.operators.slicing import get_slice_row_limit
from tickweir.workspace import materialize

BROADCAST_ROWS_SETTING = "spark.tickweir.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a narrow table is within the broadcast row limit. Triggers a count."""
    return table.count() <= get_broadcast_row_limit(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if it is within the broadcast row limit."""
    return F.broadcast(table) if fits_broadcast(table) else table


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], fits: bool | None = None
) -> DataFrame:
    """Left-join ``rows`` with ``table``. ``fits`` is ``fits_broadcast(table)``, if already known.

    A small table is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled,
    and each key with too many rows for one task is salted to spread it over enough tasks.
    """
    if fits is None:
        fits = fits_broadcast(table)
    if fits:
        return rows.join(F.broadcast(table), list(keys), "left")

    key_hash = F.xxhash64(*keys)
    salt_count = F.coalesce("_ways", F.lit(1))
    required_salts = F.ceil(
        F.count("*") / get_slice_row_limit(rows.sparkSession)
    ).alias("_ways")
    skewed_keys = (
        rows.groupBy(key_hash.alias("_key")).agg(required_salts).filter(salt_count > 1)
    )
    skewed_keys = broadcast_if_small(materialize(skewed_keys, "busy-keys"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = df.withColumn("_key", key_hash).join(
            skewed_keys, "_key", "left"
        )
        return with_salt_count.select(*df.columns, salt.alias("_salt"))

    # Salt by partition ID: it is all that distinguishes duplicate rows and is stable across task retries.
    salted_rows = add_salt(rows, F.spark_partition_id() % salt_count)
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_rows.join(
        replicated_table.hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")
