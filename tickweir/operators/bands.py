"""Color bands for panel values, based on each symbol's configured threshold steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A volatility exactly on a threshold may be computed slightly below it, depending on the
# floating-point summation order. This relative tolerance keeps its color stable across runs.
ROUNDING_TOLERANCE = {"volatility": 1e-9}


def with_band(df: DataFrame, band_steps: DataFrame, metric: str) -> DataFrame:
    """Add ``band``: the color of the highest threshold step that the ``metric`` column reaches.

    A step with a null lower bound is the base step. Ties go to the highest ``step_id``. The band
    is null if the value is null or no step applies. Each symbol's steps are collected into one row,
    so the join never duplicates rows of ``df``.
    """
    steps_by_symbol = (
        band_steps.filter(F.col("metric") == metric)
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("step_from", "step_id", "color")).alias("steps"))
    )
    value = F.col(metric) * (1 + ROUNDING_TOLERANCE.get(metric, 0))
    matching_steps = F.filter(
        "steps", lambda step: F.coalesce(step.step_from, value) <= value
    )
    return (
        df.join(steps_by_symbol, "symbol", "left")
        .withColumn("band", F.array_max(matching_steps)["color"])
        .drop("steps")
    )
