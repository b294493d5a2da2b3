from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force, odd_tables
from tests.brute_force import assert_indicators
from tests.comparing import assert_same_rows, read_data_files, run_sql, values
from tests.made_up import DAY_MS, add_rows, message
from tickweir.functions.numbers import parse_finite_double
from tickweir.jobs import indicators
from tickweir.operators.risk import RiskRules, score_messages
from tickweir.plans import risk, risk_sql
from tickweir.session import tuned
from tickweir.sinks.stores import IndicatorStore
from tickweir.sources.tables import read_table


def write_and_read_messages(spark, data_dir, rows):
    add_rows(data_dir, "trade_messages", rows)
    return read_table(spark, data_dir, "trade_messages")


def test_parses_only_finite_decimals(spark):
    texts = [*odd_tables.EDGE_CASE_NUMBERS, ".", "1.2.3", "1/2", "1 2", "\t1", "1\n"]
    texts += ["٣", "1f", "9" * 400]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    numbers = [row[0] for row in df.select(parse_finite_double("text")).collect()]
    assert numbers == [brute_force.parse_finite_float(text) for text in texts]


@pytest.mark.parametrize("frames", [(101, 51), (2, 1), (16, 7)])
def test_scores_are_exact_across_slices_and_arrow_batches(spark, odd_dir, frames):
    messages = read_table(spark, odd_dir, "trade_messages")
    expected = brute_force.indicators(odd_tables.trade_messages(), frames)
    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_indicators(score_messages(messages, rules=RiskRules(*frames)), expected)


def test_scores_are_numerically_stable_with_extreme_prices(spark, work):
    series = {
        "SPIKE": ["0.1"] * 20 + ["1e15"] + ["0.1"] * 130 + ["0.10000001"],
        "TICKS": [f"{60_000 + (n * n % 7) * 1e-8:.8f}" for n in range(200)],
        "HUGE": ["1e200", "2e200", "4e200", "1"],
        "TINY": ["1e-200", "2e-200", "4e-200"],
        "GAP": ["1", "2"] + [None] * 120 + ["3", "5"],
        "ALONE": ["1"],
    }
    prices = [
        (symbol, price) for symbol, raw_prices in series.items() for price in raw_prices
    ]
    rows = [
        message(n, n, price, symbol=symbol) for n, (symbol, price) in enumerate(prices)
    ]
    scored = score_messages(write_and_read_messages(spark, work, rows))
    assert_indicators(scored, brute_force.indicators(rows))


def test_single_message_has_no_score(spark, work):
    scored = score_messages(write_and_read_messages(spark, work, [message(1, 0)]))
    assert_indicators(scored, {1: (None, None)})


def test_rejects_price_frame_too_small_for_stddev():
    with pytest.raises(ValueError, match="price_frame"):
        RiskRules(price_frame=1)


def test_strict_mode_fails_only_on_unparseable_numbers(spark, work):
    add_rows(
        work, "trade_messages", [message(1, 0, None), message(2, 0, trade_time=-1)]
    )
    assert len(risk.trades_features(spark, work, strict=True).collect()) == 2
    add_rows(work, "trade_messages", [message(3, 0, "1,5")])
    with pytest.raises(PySparkException, match="message 3: unreadable price '1,5'"):
        risk.trades_features(spark, work, strict=True).collect()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (risk.alerts, risk_sql.ALERT_FIGURES),
        (risk.stream_alerts, risk_sql.RELEASED_ALERT_FIGURES),
    ],
    ids=["batch", "stream"],
)
def test_alert_descriptions_contain_scores(spark, odd_dir, query, sql):
    def parse_score(group):
        return F.regexp_extract("description", r"^Risk=(\S+), Z=(\S+)$", group).cast(
            "double"
        )

    alerts = query(spark, odd_dir).withColumns(
        {"risk_score": parse_score(1), "z_score": parse_score(2)}
    )
    expected = run_sql(sql, odd_dir)
    assert len(expected["risk_level"].unique()) == 2
    assert_same_rows(alerts.drop("description"), expected)


def test_partition_sizes_count_every_scorable_message(spark, odd_dir):
    sizes = risk.partition_sizes(spark, odd_dir).filter(
        "file_count > 0 and total_bytes > 0"
    )
    count_sql = f"SELECT symbol, count(*) AS row_count FROM ({risk_sql.RISK_INDICATORS}) GROUP BY ALL"
    assert_same_rows(sizes.select("symbol", "row_count"), run_sql(count_sql, odd_dir))


def test_store_reports_file_stats_and_prunes_partitions_by_symbol(spark, odd_dir, work):
    store = IndicatorStore(spark, work)
    indicators.rebuild(store, read_table(spark, odd_dir, "trade_messages"))
    files = read_data_files(work)
    totals = (
        store.partition_sizes().agg(F.sum("file_count"), F.sum("total_bytes")).first()
    )
    assert totals == (len(files), sum(map(len, files.values())))

    # Corrupt this partition so the read fails unless it is pruned.
    for path in Path(work, "symbol=BTCUSDT").rglob("*.parquet"):
        path.write_bytes(b"broken")
    symbols = ["", "btcusdt", "0042"]
    assert set(values(store.read(symbols), "symbol")) == set(symbols)


def test_backfill_overwrites_only_target_day(spark, work):
    rng = Random(1)
    rows = [
        message(n, (n // 200 - 1) * DAY_MS + n, str(rng.random())) for n in range(600)
    ]
    rows += [
        message(600 + n, -30 * n * DAY_MS, str(n), symbol="RARE") for n in range(3)
    ]
    messages = write_and_read_messages(spark, work, rows)
    store = IndicatorStore(spark, f"{work}/store")
    stale = write_and_read_messages(
        spark, f"{work}/wrong", [message(999, 5, symbol="GONE")]
    )
    indicators.rebuild(
        store, messages.filter("message_id not between 210 and 220").union(stale)
    )

    def read_other_days():
        return {
            n: c
            for n, c in read_data_files(store.path).items()
            if "2024-03-01" not in n
        }

    files_before = read_other_days()
    for _ in range(2):
        indicators.backfill_day(store, messages, date(2024, 3, 1))
        assert_indicators(store.read(), brute_force.indicators(rows))
        assert read_other_days() == files_before
