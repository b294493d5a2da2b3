import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tickweir.operators.joins import BROADCAST_ROWS_SETTING, look_up
from tickweir.session import tuned


@pytest.mark.parametrize("busy_key", [7, None])
def test_skewed_key_is_spread_across_partitions_when_lookup_cannot_be_broadcast(
    spark, busy_key
):
    join_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(busy_key))
    skewed_df = spark.range(0, 32_000, 1, 32).select(join_key.alias("key"))
    lookup_df = spark.range(5000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    settings = {BROADCAST_ROWS_SETTING: "4999", "spark.sql.adaptive.enabled": "false"}
    with tuned(spark, settings):
        joined_df = look_up(skewed_df, lookup_df, ["key"])
        partition_ids = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toArrow()
            .to_pandas()
            .task
        )
        assert partition_ids.nunique() == 8
        assert partition_ids.value_counts(normalize=True).max() < 1 / 3
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
