"""A one-minute-ahead volatility forecast.

Based on the heterogeneous autoregressive (HAR) model (Corsi, 2009): the next log volatility is a
linear combination of its trailing means over several horizons. It is fitted as a correction to the
persistence baseline (the previous minute's value), so its training error never exceeds the
baseline's. The volatility features are log differences, so one model works at any price level.
"""

from datetime import date
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.models.volatility_steps import minute_volatility
from tickweir.workspace import materialize

# Window sizes of the trailing means, counted in a symbol's minutes with positive volatility.
_HORIZONS = (4, 16, 64)
_FEATURES = (
    *(f"mean_{h}" for h in _HORIZONS),
    "mean_ever",
    "spike",
    "thin",
    "thin_gap",
)
_RIDGE_PENALTY = 1e-3


class ForecastErrors(NamedTuple):
    """Mean squared log errors on the held-out minutes; ``None`` if there are none."""

    minutes: int
    model: float | None
    baseline: float | None


def forecast(trades: DataFrame, held_out_from: date) -> DataFrame:
    """Forecast each minute that directly follows one with positive volatility.

    The model is trained only on days before ``held_out_from``.
    """
    examples = materialize(_build_examples(trades), "examples").withColumn(
        "held_out", clock.utc_day("bucket_start") >= F.lit(held_out_from)
    )
    correction = _fit_correction(examples.filter(~F.col("held_out")))
    return examples.select(
        "symbol",
        "bucket_start",
        "held_out",
        "previous_volatility",
        "volatility",
        (F.col("previous_volatility") * F.exp(correction)).alias("forecast"),
    )


def evaluate_holdout(forecasts: DataFrame) -> ForecastErrors:
    """Evaluate the model against the baseline on the holdout set."""

    def mean_squared_log_error(prediction_col: str) -> Column:
        return F.avg(F.pow(F.log(F.col(prediction_col) / F.col("volatility")), 2))

    metrics = (
        F.count("*"),
        mean_squared_log_error("forecast"),
        mean_squared_log_error("previous_volatility"),
    )
    return ForecastErrors(*forecasts.filter("held_out").agg(*metrics).first())


def _build_examples(trades: DataFrame) -> DataFrame:
    """Build one example per target minute, with features from earlier minutes only."""
    symbol_window = Window.partitionBy("symbol").orderBy("bucket_start")
    previous_level = F.lag("level").over(symbol_window)

    def relative_trailing_mean(frame_start: int) -> Column:
        return (
            F.avg("level").over(symbol_window.rowsBetween(frame_start, -1))
            - previous_level
        )

    long_horizon_gap = F.col(f"mean_{_HORIZONS[-1]}")
    return (
        minute_volatility(trades)
        .withColumn("level", F.log("volatility"))
        .withColumns(
            {
                "previous_start": F.lag("bucket_start").over(symbol_window),
                "previous_volatility": F.lag("volatility").over(symbol_window),
                "change": F.col("level") - previous_level,
                **{
                    f"mean_{horizon}": relative_trailing_mean(-horizon)
                    for horizon in _HORIZONS
                },
                "mean_ever": relative_trailing_mean(Window.unboundedPreceding),
                # Volatility estimated from few prices is noisy and should carry less weight.
                "thin": 1 / F.lag("price_count").over(symbol_window),
            }
        )
        .filter(clock.seconds_between("previous_start", "bucket_start") == clock.MINUTE)
        .withColumns(
            {
                "spike": F.least(long_horizon_gap, F.lit(0.0)),
                "thin_gap": F.col("thin") * long_horizon_gap,
            }
        )
    )


def _fit_correction(train_df: DataFrame) -> Column:
    """Fit the change in log volatility and return it as an expression over the feature columns."""
    if train_df.isEmpty():
        return F.lit(0.0)
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol="change", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(assembled)
    # Round away floating-point noise from the summation order so results are reproducible.
    terms = [
        round(float(w), 8) * F.col(name)
        for name, w in zip(_FEATURES, model.coefficients)
    ]
    return sum(terms, F.lit(round(model.intercept, 8)))
