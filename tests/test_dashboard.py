from pathlib import Path

import pytest

from tests.comparing import as_dicts, assert_same_rows, run_sql, values
from tests.made_up import DAY_MS, MINUTE_MS, add_rows, timestamp_at, trade
from tickweir.operators import timeline
from tickweir.operators.dashboard import PanelSymbols, View
from tickweir.operators.panels import Selection
from tickweir.plans import dashboard, dashboard_sql
from tickweir.sinks.stores import trade_store
from tickweir.sources.tables import read_table

DEFAULT_SELECTION = Selection(
    ["BTCUSDT", "SOLUSDT"],
    timestamp_at(0),
    timestamp_at(MINUTE_MS).replace(tzinfo=None),
)


@pytest.fixture
def landed(spark, work):
    """Write a day-partitioned table with trades at and just outside the ``DEFAULT_SELECTION`` bounds."""
    rows = [
        trade(1, -2 * DAY_MS),
        trade(2, -0.001),
        trade(3, 0),
        trade(4, MINUTE_MS, 7.0),
    ]
    rows += [trade(5, MINUTE_MS + 0.001, 8.0), trade(6, 5, symbol="ETHUSDT")]
    rows += [trade(7, 5, symbol="SOLUSDT"), trade(8, -2 * DAY_MS, 9.0, symbol="QUIET")]
    add_rows(f"{work}/input", "trades", rows)
    store = trade_store(spark, f"{work}/trades.parquet")
    store.overwrite(read_table(spark, f"{work}/input", "trades"))
    return work


def corrupt_oldest_partition(data_dir):
    """Corrupt the oldest partition's files so that any query scanning them fails."""
    for path in Path(data_dir, "trades.parquet", "day=2024-02-28").glob("*.parquet"):
        path.write_bytes(b"broken")


def test_selection_has_inclusive_bounds_and_prunes_partitions(spark, landed):
    corrupt_oldest_partition(landed)
    assert values(
        dashboard.price_series(spark, landed, selection=DEFAULT_SELECTION), "trade_id"
    ) == [3, 4, 7]
    counts = dashboard.trades_per_minute(spark, landed, selection=DEFAULT_SELECTION)
    assert values(counts, "trade_count") == [1, 2]
    quantities = dashboard.quantity_series(spark, landed, selection=DEFAULT_SELECTION)
    assert values(quantities, "series") == ["BTC Volume", "BTC Volume", "SOL Volume"]
    whale_trades = dashboard.whale_trades(
        spark, landed, selection=DEFAULT_SELECTION, limit=14.0
    )
    assert values(whale_trades, "trade_id") == [3, 7]


def test_default_refresh_reads_only_recent_partitions(spark, landed):
    corrupt_oldest_partition(landed)
    points = dashboard.dashboard_refresh(spark, landed)
    assert len(as_dicts(points.filter("series = 'price'"))) == 5
    assert values(points.filter("series = 'last_price'"), "point_value") == [8.0, 100.5]


def test_last_prices_ignore_time_range(spark, landed):
    view = View(
        PanelSymbols(["BTCUSDT"], last_price=["BTCUSDT", "QUIET", "NONE"]),
        timestamp_at(0),
        timestamp_at(10),
    )
    points = dashboard.dashboard_refresh(spark, landed, view=view)
    assert values(points.filter("series = 'price'"), "point_time") == [timestamp_at(0)]
    assert values(points.filter("series = 'last_price'"), "point_value") == [8.0, 9.0]


def test_symbol_filters_apply_per_panel(spark, landed):
    symbols = PanelSymbols(
        [], [], ["BTCUSDT"], [], pressure=["SOLUSDT"], volume=["ETHUSDT"]
    )
    points = dashboard.dashboard_refresh(spark, landed, view=View(symbols))
    assert set(points.select("series", "symbol").collect()) == {
        ("quantity", "BTCUSDT"),
        ("buy_volume", "SOLUSDT"),
        *[(series, "ETHUSDT") for series in ("volume_5m", "volume_1h")],
        ("trade_count", None),
    }


def test_range_queries_match_sql_when_bucket_mark_limit_is_exceeded(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_MARKS_PER_BUCKET", 0)
    for query, sql in [
        (dashboard.trades_total_by_range, dashboard_sql.TRADES_TOTAL_BY_RANGE),
        (dashboard.price_legend_by_range, dashboard_sql.PRICE_LEGEND_BY_RANGE),
    ]:
        assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))


def test_refresh_is_isolated_from_concurrent_appends(spark, work):
    add_rows(work, "trades", [trade(1, 0)])
    points = dashboard.dashboard_refresh(spark, work)
    add_rows(work, "trades", [trade(2, 1)])
    assert set(values(points, "point_time")) == {timestamp_at(0)}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, landed, capsys):
    dashboard.volume_5m(spark, landed, selection=DEFAULT_SELECTION).explain("formatted")
    plan = capsys.readouterr().out
    assert "In(symbol, [BTCUSDT,SOLUSDT])" in plan
    assert "GreaterThanOrEqual(traded_at" in plan
    assert (
        "ReadSchema: struct<symbol:string,quantity:double,traded_at:timestamp>" in plan
    )
