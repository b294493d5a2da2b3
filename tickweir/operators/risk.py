"""Price risk scoring: how far each price deviates from its symbol's recent trades."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.functions.columns import is_true
from tickweir.functions.market import is_whale
from tickweir.functions.numbers import parse_finite_double, round_half_up
from tickweir.operators.moving import moving_statistics

INDICATOR_COLUMNS = ("symbol", "price", "risk_score", "dynamic_threshold", "event_time")


@dataclass(frozen=True)
class RiskRules:
    """Parameters for risk scoring.

    ``risk_score`` is ``risk_scale`` times the absolute z-score of a price over the last
    ``price_frame`` trades; it is unbounded. ``dynamic_threshold`` is ``threshold_factor`` times the
    mean of the last ``threshold_frame`` absolute z-scores.
    """

    price_frame: int = 101
    threshold_frame: int = 51
    risk_scale: float = 20.0
    threshold_factor: float = 3.0
    critical_risk: float = 100.0

    def __post_init__(self):
        if self.price_frame < 2 or self.threshold_frame < 1:
            raise ValueError(
                "price_frame needs at least 2 rows and threshold_frame at least 1"
            )

    @property
    def lookback(self) -> int:
        """Number of preceding trades of the same symbol that can affect a trade's indicators."""
        return self.price_frame + self.threshold_frame - 2

    def is_outlier(self, column: str = "risk_score") -> Column:
        """Check whether a risk score exceeds ``critical_risk`` by more than rounding error."""
        risk = F.col(column)
        return (risk > self.critical_risk) & (F.round(risk, 4) > self.critical_risk)


DEFAULT_RULES = RiskRules()


def is_scorable() -> Column:
    """Check whether a message has a symbol and a trade time in the supported range."""
    return F.col("symbol").isNotNull() & clock.is_storable_ms("trade_time")


def select_scorable(messages: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Filter to scorable typed messages and select the scoring inputs plus ``extra_cols``."""
    return messages.filter(is_scorable()).select(
        "message_id",
        "symbol",
        "trade_time",
        parse_finite_double("price").alias("price"),
        *extra_cols
    )


def score(
    trades: DataFrame,
    tie_breakers: Sequence[str] = ("message_id",),
    rules: RiskRules = DEFAULT_RULES,
    row_count: int | None = None,
) -> DataFrame:
    """Add the moving statistics, ``risk_score``, ``dynamic_threshold`` and ``event_time``.

    ``trades`` must contain scorable rows with a numeric ``price``. ``tie_breakers`` identify a row
    and order trades within the same millisecond. An approximate ``row_count`` saves one pass.
    """
    order_by = ["trade_time", *tie_breakers]
    stats = moving_statistics(
        trades, order_by, rules.price_frame, rules.threshold_frame, row_count
    )
    return stats.withColumns(
        {
            "risk_score": F.abs("z_score") * rules.risk_scale,
            "dynamic_threshold": F.col("mean_abs_z") * rules.threshold_factor,
            "event_time": clock.event_time("trade_time"),
        }
    )


def score_messages(
    messages: DataFrame, *extra_cols: str | Column, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Score stored typed messages. Counting them is cheap because it uses Parquet metadata."""
    return score(
        select_scorable(messages, *extra_cols), rules=rules, row_count=messages.count()
    )


def top_risk_trades_per_day(scored: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` riskiest trades per symbol and day, breaking near ties by lowest ID."""
    rank_window = Window.partitionBy("symbol", "row_date").orderBy(
        round_half_up("risk_score", 3).desc(), "message_id"
    )
    return (
        scored.filter(F.col("risk_score").isNotNull())
        .withColumn("row_date", clock.row_date("event_time"))
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .filter(F.col("risk_rank") <= count)
        .select(
            "symbol",
            "row_date",
            "risk_rank",
            "message_id",
            "event_time",
            "price",
            "risk_score",
        )
    )


def daily_report(indicators: DataFrame) -> DataFrame:
    """Summarize indicator counts, risk scores and thresholds per symbol and day."""
    return indicators.groupBy(
        "symbol", clock.row_date("event_time").alias("row_date")
    ).agg(
        F.count("*").alias("indicator_rows"),
        F.count("risk_score").alias("scored_rows"),
        F.avg("risk_score").alias("mean_risk"),
        F.max("risk_score").alias("max_risk"),
        F.avg("dynamic_threshold").alias("mean_threshold"),
    )


def whale_risk_per_day(
    scored: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compare daily risk for whale and non-whale trades. Requires a numeric ``quantity``."""
    return scored.groupBy(
        "symbol",
        clock.row_date("event_time").alias("row_date"),
        is_true(is_whale()).alias("is_whale"),
    ).agg(
        F.count("*").alias("trade_count"),
        F.count_if(rules.is_outlier()).alias("outlier_count"),
        F.avg("risk_score").alias("mean_risk"),
    )
