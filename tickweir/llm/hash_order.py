"""Prefix sums in a deterministic pseudorandom order, within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.llm.staging import materialize


class HashOrder:
    """Computes prefix sums of ``weight`` within each ``group``, ordered by ``key``, a 64-bit hash.

    Hashes are uniform, so equal-width ranges have similar row counts and range partitioning needs
    no sampling. Each group is split into at least as many ranges as there are shuffle partitions.
    The first pass sums each range; the second sorts each range and adds the total of the preceding
    ranges. Only rows with identical keys must be processed by the same task. Null is a valid group
    key.
    """

    def __init__(self, df: DataFrame, group: Column, key: Column, weight: Column):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._rows = df.select(
            F.struct("*").alias("row"),
            # Wrap the group key in a struct to make joins on it null-safe.
            F.struct(group.alias("value")).alias("group"),
            key.alias("key"),
            weight.cast("long").alias("weight"),
        ).withColumn("range", F.shiftright("key", 64 - num_partitions.bit_length()))
        range_sums = self._rows.groupBy("group", "range").agg(
            F.sum("weight").alias("weight")
        )
        self._ranges = materialize(range_sums, "range-sums")

    def totals(self) -> DataFrame:
        """Return the ``total`` weight per ``group``, a struct with the group key in ``value``."""
        return self._ranges.groupBy("group").agg(F.sum("weight").alias("total"))

    def prefix_sums(self, group_attributes: DataFrame | None = None) -> DataFrame:
        """Return each ``row`` struct, its ``weight``, and its exclusive prefix sum as ``before``.

        If given, ``group_attributes`` (one row per ``group`` in ``totals``) is joined to the result.
        """

        def sum_preceding(window) -> Column:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.zeroifnull(F.sum("weight").over(preceding))

        range_offset = sum_preceding(Window.partitionBy("group").orderBy("range"))
        ranges = self._ranges.select("group", "range", range_offset.alias("before"))
        if group_attributes is not None:
            ranges = ranges.join(group_attributes, "group")
        row_offset = sum_preceding(Window.partitionBy("group", "range").orderBy("key"))
        return (
            self._rows.join(ranges.hint("shuffle_hash"), ["group", "range"])
            .withColumn("before", F.col("before") + row_offset)
            .drop("group", "range", "key")
        )
