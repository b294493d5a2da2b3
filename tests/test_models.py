import math
import statistics
from collections import defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, odd_tables
from tests.comparing import as_dicts, assert_same_rows, run_sql, values
from tests.made_up import MIDNIGHT_MS, MINUTE_MS, add_rows, timestamp_at, message, trade
from tickweir.functions import clock
from tickweir.models import trade_outliers, volatility_forecast
from tickweir.operators import risk
from tickweir.plans import health, signals, signals_sql
from tickweir.plans.common_sql import VALID_EPOCH_MS_RANGE, bucket
from tickweir.sources.tables import read_table

on_large_and_odd_tables = pytest.mark.parametrize(
    "tables", ["large_dir", "odd_dir"], indirect=True
)

MINUTE_VOLATILITY_SQL = f"""
SELECT symbol, {bucket("1 minute")} AS bucket_start, stddev_samp(price) AS volatility
FROM trades WHERE price > 0 GROUP BY 1, 2 HAVING min(price) < max(price)
"""


@pytest.fixture
def tables(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(sql, data_dir):
    """Run a query and group the values of its last column by the remaining columns."""
    groups = defaultdict(list)
    for row in run_sql(sql, data_dir).to_pylist():
        *key, value = row.values()
        groups[tuple(key)].append(value)
    return groups


def assert_quantiles(observations, estimates):
    observations = np.array(observations)
    for probability, estimate in estimates.items():
        assert estimate in observations
        assert (observations < estimate).mean() <= probability + 0.001
        assert (observations <= estimate).mean() >= probability - 0.001


def assert_converged(log_volatilities, thresholds):
    log_thresholds = np.log(thresholds)
    bands = np.searchsorted(log_thresholds, log_volatilities, side="right")
    assert set(bands) == {0, 1, 2, 3}
    centroids = np.array(
        [np.mean(np.array(log_volatilities)[bands == band]) for band in range(4)]
    )
    assert log_thresholds == pytest.approx(
        (centroids[:-1] + centroids[1:]) / 2, abs=0.01
    )


@on_large_and_odd_tables
def test_notional_quantiles_are_within_rank_error_tolerance(spark, tables):
    sql = "SELECT symbol, price * quantity FROM trades WHERE price > 0 AND quantity > 0"
    notionals_by_symbol = query_grouped_values(sql, tables)
    for row in signals.approx_notional_quantiles(spark, tables).collect():
        notionals = notionals_by_symbol.pop((row.symbol,))
        assert row.trade_count == len(notionals)
        assert row.whale_count == sum(value > 50_000 for value in notionals)
        assert_quantiles(notionals, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})
    assert not notionals_by_symbol


@on_large_and_odd_tables
def test_latency_quantiles_are_within_rank_error_tolerance(spark, tables):
    sql = f"""
    SELECT {bucket("1 hour", "arrived_at")}, epoch_us(arrived_at) // 1000 - trade_time
    FROM trade_messages WHERE trade_time {VALID_EPOCH_MS_RANGE}"""
    latencies_by_hour = query_grouped_values(sql, tables)
    for row in as_dicts(health.approx_feed_latency(spark, tables)):
        latencies = latencies_by_hour.pop((row["bucket_start"].replace(tzinfo=None),))
        assert row["message_count"] == len(latencies)
        assert row["over_1s_count"] == sum(latency > 1000 for latency in latencies)
        assert_quantiles(
            latencies, {0.5: row["p50_ms"], 0.95: row["p95_ms"], 0.99: row["p99_ms"]}
        )
    assert not latencies_by_hour


@on_large_and_odd_tables
def test_approx_distinct_order_counts_are_within_five_percent(spark, tables):
    sql = f"""
    SELECT symbol, strftime(epoch_ms(trade_time), '%Y-%m-%d'), [buyer_id, seller_id]
    FROM trade_messages WHERE symbol IS NOT NULL AND trade_time {VALID_EPOCH_MS_RANGE}"""
    orders_by_symbol_day = query_grouped_values(sql, tables)
    for row in signals.approx_distinct_orders(spark, tables).collect():
        orders = orders_by_symbol_day.pop((row.symbol, row.row_date))
        exact_counts = [len(set(side) - {None}) for side in zip(*orders)]
        assert row.message_count == len(orders)
        assert [row.buy_orders, row.sell_orders] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
    assert not orders_by_symbol_day


@on_large_and_odd_tables
def test_fitted_thresholds_are_midpoints_between_band_centroids(spark, tables):
    log_volatilities = query_grouped_values(
        f"SELECT symbol, ln(volatility) FROM ({MINUTE_VOLATILITY_SQL})", tables
    )
    fitted = sorted(signals.volatility_steps_fit(spark, tables).collect())
    assert fitted == sorted(signals.volatility_steps_fit(spark, tables).collect())
    for symbol, minute_count, *thresholds in fitted:
        assert minute_count == len(log_volatilities[symbol,])
        assert_converged(log_volatilities.pop((symbol,)), thresholds)
    assert all(len(observations) < 20 for observations in log_volatilities.values())


@pytest.mark.parametrize("ordinary, steps", [(200, 50), (1500, 1500)])
def test_clipping_removes_outliers_masked_by_larger_ones(spark, work, ordinary, steps):
    rows = [trade(n, n, 100 + n / 1000, symbol="CALM") for n in range(2000)]
    rows += [trade(n, n, 100 + n % steps / 100) for n in range(ordinary)]
    rows += [trade(None, 0, 10.0**exponent) for exponent in (3, 6, 9, 12)]
    add_rows(work, "trades", rows)
    baseline = signals.clipped_price_baseline(spark, work)
    assert values(baseline, "removed_count") == [0, 4]
    assert_same_rows(baseline, run_sql(signals_sql.CLIPPED_PRICE_BASELINE, work))


def test_threshold_fit_requires_four_distinct_volatilities(spark, work):
    spreads_by_symbol = {
        "THREE": [1, 2, 4] * 8,
        "FOUR": [1] * 30 + [1.0001, 1.0002, 500],
    }
    rows = [
        trade(None, minute * MINUTE_MS, price, symbol=symbol)
        for symbol, spreads in spreads_by_symbol.items()
        for minute, spread in enumerate(spreads)
        for price in (100.0, 100.0 + spread)
    ]
    add_rows(work, "trades", rows)
    thresholds = {
        row.symbol: row[2:]
        for row in signals.volatility_steps_fit(spark, work).collect()
    }
    assert thresholds["THREE"] == (None, None, None)
    assert_converged(
        [math.log(statistics.stdev([0, s])) for s in spreads_by_symbol["FOUR"]],
        thresholds["FOUR"],
    )


@on_large_and_odd_tables
def test_forecasts_beat_naive_baseline_on_holdout_day(spark, tables):
    forecasts = signals.volatility_forecast(spark, tables)
    sql = f"""
    WITH minutes AS ({MINUTE_VOLATILITY_SQL})
    SELECT symbol, bucket_start,
        bucket_start >= (SELECT max({bucket("1 day")}) FROM trades WHERE price > 0) AS held_out,
        lag(volatility) OVER history AS previous_volatility, volatility
    FROM minutes WINDOW history AS (PARTITION BY symbol ORDER BY bucket_start)
    QUALIFY lag(bucket_start) OVER history = bucket_start - INTERVAL 1 MINUTE"""
    assert_same_rows(forecasts.drop("forecast"), run_sql(sql, tables))

    forecasts_pdf = forecasts.toArrow().to_pandas()
    predictions = forecasts_pdf[["forecast", "previous_volatility"]]
    log_mse = (
        (np.log(predictions.div(forecasts_pdf.volatility, axis=0)) ** 2)
        .groupby(forecasts_pdf.held_out)
        .mean()
    )
    assert np.isfinite(np.log(forecasts_pdf.forecast)).all()
    assert log_mse.forecast[False] <= log_mse.previous_volatility[False]
    assert log_mse.forecast[True] <= 0.9 * log_mse.previous_volatility[True]
    holdout_metrics = volatility_forecast.evaluate_holdout(forecasts)
    assert holdout_metrics == pytest.approx(
        (forecasts_pdf.held_out.sum(), *log_mse.loc[True])
    )


def test_forecasts_have_no_leakage_from_current_or_future_minutes(spark, odd_dir):
    trades = read_table(spark, odd_dir, "trades")
    cutoff = clock.timestamp_literal(timestamp_at(20 * MINUTE_MS))
    factor = F.when(F.col("traded_at") >= cutoff, 50).otherwise(1)
    baseline_df, perturbed_df = (
        volatility_forecast.forecast(df, held_out_from=date(2024, 3, 1))
        .where(F.col("bucket_start") <= cutoff)
        .drop("volatility")
        for df in (trades, trades.withColumn("price", F.col("price") * factor))
    )
    assert max(values(baseline_df, "bucket_start")) == timestamp_at(20 * MINUTE_MS)
    assert_same_rows(baseline_df, perturbed_df)


def test_injected_outliers_are_detected_with_correct_main_factor(spark, work):
    rng, rows, price, ms = Random(1), [], 100.0, 0
    injected_outliers = {500: "price_move", 1500: "size", 2500: "pace"}
    for message_id in range(3000):
        factor = injected_outliers.get(message_id)
        price *= math.exp(0.05 if factor == "price_move" else rng.gauss(0, 0.001))
        ms += 0 if factor == "pace" else round(rng.lognormvariate(7, 0.5))
        quantity = 1e5 if factor == "size" else rng.lognormvariate(0, 0.5)
        rows.append(message(message_id, ms, str(price), quantity=str(quantity)))
    add_rows(work, "trade_messages", rows)

    messages = read_table(spark, work, "trade_messages")
    outliers = trade_outliers.score(messages, share=0.0045).where("is_outlier")
    main_factors = dict(outliers.select("message_id", "main_factor").collect())
    assert injected_outliers.items() <= main_factors.items()
    assert len(main_factors) < 15


def test_detects_each_outlier_type_in_sample_trades(spark, large_dir):
    messages = read_table(spark, large_dir, "trade_messages")
    baseline_pdf = trade_outliers.score(messages).toArrow().to_pandas().dropna()
    assert baseline_pdf.is_outlier.mean() == pytest.approx(
        trade_outliers.OUTLIER_FRACTION, rel=0.1
    )
    assert (
        baseline_pdf[baseline_pdf.is_outlier]
        .main_factor.value_counts(normalize=True)
        .max()
        < 0.7
    )

    # Append synthetic outliers after a symbol's last trade: extreme in size, in pace, then in all features.
    btc_features = baseline_pdf[baseline_pdf.symbol == "BTCUSDT"][
        list(trade_outliers.FEATURES)
    ]
    medians = btc_features.quantile(0.5)
    upper_quantiles = btc_features.quantile(0.996)
    injected_outliers = [{"size": medians["size"] + 20}, {"pace": -22}]
    injected_outliers.append(
        {**upper_quantiles, "pace": btc_features.pace.quantile(0.004)}
    )
    btc_messages = messages.where(
        "symbol = 'BTCUSDT' and try_cast(price as double) > 0"
    )
    last_message = (
        btc_messages.where(risk.is_scorable())
        .orderBy("trade_time", "message_id")
        .tail(1)[0]
    )
    rows = []
    price = float(last_message.price)
    ms = last_message.trade_time - MIDNIGHT_MS
    for message_id, overrides in enumerate(injected_outliers, start=10**15):
        features = {**medians, **overrides}
        price *= math.exp(features["price_move"])
        ms += math.ceil(1000 / math.exp(features["pace"]))
        quantity = str(math.exp(features["size"]) / price)
        rows.append(
            message(0, ms, str(price), quantity=quantity) | {"message_id": message_id}
        )
    scored_df = trade_outliers.score(
        messages.union(spark.createDataFrame(rows, messages.schema))
    )
    injected_rows = (
        scored_df.where(F.col("message_id") >= 10**15).orderBy("message_id").collect()
    )
    assert [row.is_outlier for row in injected_rows] == [True] * 3
    assert [row.main_factor for row in injected_rows[:2]] == ["size", "pace"]


def test_outlier_scores_cover_all_messages_with_positive_price_and_quantity(
    spark, odd_dir
):
    def is_eligible(row):
        parsed_values = [
            brute_force.parse_finite_float(row[column]) or 0
            for column in ("price", "quantity")
        ]
        return brute_force.is_scorable(row) and min(parsed_values) > 0

    scored_df = trade_outliers.score(read_table(spark, odd_dir, "trade_messages"))
    scored_pdf = scored_df.toArrow().to_pandas()
    eligible_messages = list(filter(is_eligible, odd_tables.trade_messages()))
    assert sorted(scored_pdf.message_id) == [
        row["message_id"] for row in eligible_messages
    ]
    assert scored_pdf.outlier_score.isna().sum() == scored_pdf.symbol.nunique()

    features = scored_pdf[scored_pdf.symbol == "BTCUSDT"][list(trade_outliers.FEATURES)]
    bins = np.arcsinh((features - features.mean()) / features.std(ddof=0)).round(2)
    normal_scores = (
        ((bins.rank() - 0.5) / bins.count())
        .dropna()
        .map(statistics.NormalDist().inv_cdf)
    )
    precision_matrix = np.linalg.inv(normal_scores.corr())
    inliers = normal_scores[normal_scores.abs().max(axis=1) < 2.8]
    distances = np.sqrt(
        (inliers.to_numpy() @ precision_matrix * inliers.to_numpy()).sum(axis=1)
    )
    np.testing.assert_allclose(
        scored_pdf.outlier_score[inliers.index], distances, rtol=0.01, atol=0.002
    )
