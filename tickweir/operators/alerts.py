"""Alerts on scored trades whose risk score exceeds the dynamic threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.functions.columns import fill_template
from tickweir.operators.risk import DEFAULT_RULES, RiskRules

# Downstream consumers of the alert store match on these labels.
ALERT_TYPE = "EXPERT_ONLINE_ML_ANOMALY"
CRITICAL = "CRITICAL: Market Outlier"
WARNING = "WARNING: Unusual Volatility"
DESCRIPTION_FORMAT = "Risk=%s, Z=%s"

SWEEP_FACTORS = (3, 10, 30, 60, 100)


def build_alerts(
    scored: DataFrame,
    id_columns: Sequence[str] = ("message_id",),
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one alert per trade above its threshold, with ``id_columns`` as the leading columns."""
    return scored.filter(_is_alert()).select(
        *id_columns,
        "symbol",
        clock.row_date("event_time").alias("row_date"),
        F.col("event_time").alias("window_start"),
        F.lit(ALERT_TYPE).alias("alert_type"),
        _risk_level(rules),
        fill_template(DESCRIPTION_FORMAT, "risk_score", "z_score").alias("description"),
    )


def count_by_level(scored: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Return the alert count and maximum risk score per symbol and risk level."""
    return (
        scored.filter(_is_alert())
        .groupBy("symbol", _risk_level(rules))
        .agg(F.count("*").alias("alert_count"), F.max("risk_score").alias("max_risk"))
    )


def find_critical_episodes(
    scored: DataFrame, gap_seconds: int = clock.MINUTE, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each symbol's critical alerts into episodes with gaps of at most ``gap_seconds``.

    Alerts in the same bucket of that width always share an episode, so they are pre-aggregated.
    The sessionization window then processes one row per bucket, regardless of the alert count.
    """
    buckets = (
        scored.filter(_is_alert() & rules.is_outlier())
        .groupBy(
            "symbol",
            clock.bucket_start("event_time", gap_seconds).alias("bucket_start"),
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("alert_count"),
            F.max("risk_score").alias("peak_risk"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("bucket_start")
    idle_seconds = clock.seconds_between(
        F.lag("ended_at").over(symbol_window), "started_at"
    )
    return (
        buckets.withColumn("after_gap", idle_seconds > gap_seconds)
        .withColumn("episode", F.count_if("after_gap").over(symbol_window))
        .groupBy("symbol", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("alert_count").alias("alert_count"),
            F.max("peak_risk").alias("peak_risk"),
        )
        .drop("episode")
    )


def sweep_thresholds(
    scored: DataFrame, factors: Sequence[int] = SWEEP_FACTORS
) -> DataFrame:
    """Count the alerts that each threshold factor would raise per symbol, in a single pass."""
    factor_stats = [
        F.struct(
            F.lit(factor).alias("threshold_factor"),
            F.count("risk_score").alias("scored_rows"),
            F.count_if(F.col("risk_score") > F.col("mean_abs_z") * factor).alias(
                "alert_count"
            ),
        )
        for factor in factors
    ]
    return (
        scored.groupBy("symbol")
        .agg(F.array(*factor_stats).alias("trials"))
        .select("symbol", F.inline("trials"))
        .withColumn("alert_share", F.try_divide("alert_count", "scored_rows"))
    )


def _is_alert() -> Column:
    return F.col("risk_score") > F.col("dynamic_threshold")


def _risk_level(rules: RiskRules) -> Column:
    return F.when(rules.is_outlier(), CRITICAL).otherwise(WARNING).alias("risk_level")
