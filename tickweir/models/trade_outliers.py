"""Multivariate outlier detection on trade price move, size and pace.

Each feature is transformed to its normal score: the standard normal quantile of its rank among the
symbol's trades. Price moves have far heavier tails than the other two features and would otherwise
dominate the outliers. A trade's score is the Mahalanobis distance of its three normal scores under
its symbol's correlation matrix, and the threshold is fitted so that a given fraction of trades
exceeds it. Ranks are computed from histograms to avoid sorting the trades during fitting.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions import clock
from tickweir.functions.columns import computed_once, is_true
from tickweir.functions.numbers import parse_finite_double, round_half_up
from tickweir.operators import risk
from tickweir.operators.joins import fits_broadcast, look_up
from tickweir.operators.slicing import Slices
from tickweir.workspace import materialize

FEATURES = ("price_move", "size", "pace")
OUTLIER_FRACTION = 0.001

# Prevent division by zero for pegged prices and perfectly correlated features.
_MIN_STDDEV = {"price_move": 1e-4, "size": 0.05, "pace": 0.05}
_CORRELATION_SHRINKAGE = 0.98

# Bins per unit of asinh(z-score) in the histogram used for ranking. A z-score cannot exceed the
# square root of the trade count, so even 10**12 trades need fewer than 3,000 bins.
_BINS_PER_UNIT = 100

# One symbol has too little data to estimate tail probabilities for its most extreme ranks, so
# those also use the distribution pooled across all symbols.
_EXTREME_RANKS = 3

# Coefficients of the rational approximation of normal quantiles in Abramowitz and Stegun, 26.2.23.
_NUMERATOR_COEFFS = (2.515517, 0.802853, 0.010328)
_DENOMINATOR_COEFFS = (1.0, 1.432788, 0.189269, 0.001308)


def score(
    messages: DataFrame, share: float = OUTLIER_FRACTION, min_trades: int = 30
) -> DataFrame:
    """Score each message with a positive price and quantity, flagging about ``share`` as outliers.

    ``outlier_score`` is null for a symbol's first trade and for symbols with fewer than
    ``min_trades`` training trades. ``main_factor`` names the feature with the largest absolute
    normal score.
    """
    trades = materialize(_build_features(messages), "features")
    scaler_stats = materialize(
        _fit_scaler(trades).filter(F.col("trade_count") >= min_trades), "scales"
    )
    can_broadcast = fits_broadcast(scaler_stats)
    normalized = _with_normal_scores(
        look_up(trades, scaler_stats, ["symbol"], can_broadcast)
    )
    normalized = materialize(
        normalized.select(*trades.columns, *map(_normal_score, FEATURES)),
        "normal-scores",
    )
    correlations = materialize(_fit_correlations(normalized), "correlations")
    scored = look_up(normalized, correlations, ["symbol"], can_broadcast)
    scored = scored.withColumn("outlier_score", _mahalanobis_distance())

    distance = F.col("outlier_score")
    threshold = scored.agg(F.percentile(round_half_up(distance, 3), 1 - share)).first()[
        0
    ]
    factors = [
        F.struct(F.abs(_normal_score(f)).alias("size"), F.lit(f).alias("name"))
        for f in FEATURES
    ]
    return scored.select(
        "message_id",
        "symbol",
        "event_time",
        *FEATURES,
        "outlier_score",
        is_true(round_half_up(distance, 3) > threshold).alias("is_outlier"),
        F.when(distance.isNotNull(), F.greatest(*factors)["name"]).alias("main_factor"),
    )


def _build_features(messages: DataFrame) -> DataFrame:
    """Compute log return, log dollar notional and log trades per second since the previous trade."""
    scorable = risk.select_scorable(
        messages, parse_finite_double("quantity").alias("quantity")
    )
    log_notional = F.log("price") + F.log("quantity")
    trades = (
        computed_once(scorable, "size", log_notional)
        .filter("size is not null")
        .drop("quantity")
    )
    interarrival_ms = F.col("trade_time") - F.col("previous_time")
    return (
        Slices(
            trades, ["symbol"], ["trade_time", "message_id"], row_count=messages.count()
        )
        .with_previous(
            trades, {"previous_price": "price", "previous_time": "trade_time"}
        )
        .select(
            "message_id",
            "symbol",
            clock.event_time("trade_time").alias("event_time"),
            (F.log("price") - F.log("previous_price")).alias("price_move"),
            "size",
            F.log(1000 / (interarrival_ms + 1)).alias("pace"),
        )
    )


def _fit_scaler(trades: DataFrame) -> DataFrame:
    """Compute each feature's mean and lower-bounded standard deviation per symbol."""
    stddevs = {f: F.greatest(F.stddev_pop(f), F.lit(_MIN_STDDEV[f])) for f in FEATURES}
    return trades.groupBy("symbol").agg(
        F.count("price_move").alias("trade_count"),
        *[F.avg(f).alias(f"{f}_mean") for f in FEATURES],
        *[stddevs[f].alias(f"{f}_spread") for f in FEATURES],
    )


def _with_normal_scores(trades: DataFrame) -> DataFrame:
    """Add the ``<feature>_z`` columns read by ``_normal_score`` to trades with scaler statistics."""

    def bin_index(feature: str) -> Column:
        z_score = (F.col(feature) - F.col(f"{feature}_mean")) / F.col(
            f"{feature}_spread"
        )
        return F.rint(F.asinh(z_score) * _BINS_PER_UNIT).cast("int")

    feature_bins = F.posexplode(F.array(*map(bin_index, FEATURES))).alias(
        "feature", "cell"
    )
    binned = trades.select("symbol", "trade_count", feature_bins).dropna()
    bin_scores = materialize(
        _score_bins(binned.groupBy(*binned.columns).count()), "cell-scores"
    )
    can_broadcast = fits_broadcast(bin_scores)
    for index, feature in enumerate(FEATURES):
        feature_scores = bin_scores.filter(F.col("feature") == index).drop("feature")
        joined = look_up(
            trades.withColumn("cell", bin_index(feature)),
            feature_scores,
            ["symbol", "cell"],
            can_broadcast,
        )
        trades = joined.withColumnRenamed("z", f"{feature}_z")
    return trades


def _score_bins(histogram: DataFrame) -> DataFrame:
    """Compute each bin's normal score ``z`` from the mid-rank of its trades."""

    def mid_rank(*partition_cols: str) -> Column:
        window = Window.partitionBy("feature", *partition_cols)
        cumulative_count = F.sum("count").over(window.orderBy("cell"))
        return (cumulative_count - F.col("count") / 2) / F.sum("count").over(window)

    pooled = histogram.groupBy("feature", "cell").agg(F.sum("count").alias("count"))
    ranks = histogram.withColumn("own", mid_rank("symbol")).join(
        pooled.select("feature", "cell", mid_rank().alias("pooled")),
        ["feature", "cell"],
    )
    sign = F.signum(F.col("own") - 0.5)
    symbol_tail, pooled_tail = (
        0.5 - sign * (F.col(name) - 0.5) for name in ("own", "pooled")
    )
    is_extreme = symbol_tail * F.col("trade_count") < _EXTREME_RANKS
    tail_prob = F.least(symbol_tail, F.when(is_extreme, pooled_tail))
    return ranks.select(
        "symbol", "feature", "cell", (sign * _normal_quantile(tail_prob)).alias("z")
    )


def _normal_quantile(tail_prob: Column) -> Column:
    """Approximate the standard normal quantile for an upper-tail probability of at most 0.5."""
    t = F.sqrt(-2 * F.log(tail_prob))
    numerator, denominator = (
        sum(c * t**n for n, c in enumerate(coeffs))
        for coeffs in (_NUMERATOR_COEFFS, _DENOMINATOR_COEFFS)
    )
    return t - numerator / denominator


def _fit_correlations(normalized: DataFrame) -> DataFrame:
    """Compute shrunk pairwise normal-score correlations per symbol, using 0 for constant scores."""

    def correlation(a: Column, b: Column) -> Column:
        pearson_r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.when(
            (F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), pearson_r
        ).otherwise(0.0)

    correlations = [
        (
            _CORRELATION_SHRINKAGE * correlation(_normal_score(a), _normal_score(b))
        ).alias(f"{a}_{b}")
        for a, b in combinations(FEATURES, 2)
    ]
    return (
        normalized.filter(F.col("price_move").isNotNull())
        .groupBy("symbol")
        .agg(*correlations)
    )


def _normal_score(feature: str) -> Column:
    return F.col(f"{feature}_z")


def _mahalanobis_distance() -> Column:
    """Compute the Mahalanobis distance from each feature's residual given the preceding features."""
    x, y, z = (_normal_score(feature) for feature in FEATURES)
    xy, xz, yz = (F.col(f"{a}_{b}") for a, b in combinations(FEATURES, 2))
    y_residual, y_variance = y - xy * x, 1 - xy * xy
    beta_zy = (yz - xy * xz) / y_variance
    z_residual = z - xz * x - beta_zy * y_residual
    z_variance = 1 - xz * xz - beta_zy * beta_zy * y_variance
    return F.sqrt(
        x * x
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )
