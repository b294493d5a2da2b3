from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.comparing import as_dicts, assert_same_rows, read_data_files, run_sql, values
from tests.made_up import HOUR_MS, MINUTE_MS, add_rows, timestamp_at, trade
from tickweir.commands import LIVE_PANELS
from tickweir.files import Folder
from tickweir.operators import panels
from tickweir.plans import dashboard_sql, live_sql
from tickweir.sinks.snapshots import SnapshotStore
from tickweir.sinks.table import Table
from tickweir.sources.tables import stream_table
from tickweir.streaming import dedup, live, runner


def read_panel(spark, work, name, transform):
    if name == "dashboard":
        return SnapshotStore(
            spark, f"{work}/output", live.DASHBOARD_POINTS_SCHEMA
        ).read()
    schema = transform(stream_table(spark, work, "trades")).schema
    if name == "tiles":
        return SnapshotStore(spark, f"{work}/output", schema).read()
    return live.read_result(spark, f"{work}/output", schema)


def run_panel(spark, work, name, transform):
    start_query = {**LIVE_PANELS, "dashboard": live.start_dashboard}[name]
    query = start_query(
        stream_table(spark, work, "trades"), f"{work}/output", f"{work}/checkpoint"
    )
    runner.monitor_queries(query)
    return read_panel(spark, work, name, transform), query


@pytest.mark.parametrize(
    ("name", "shape", "sql"),
    [
        ("volatility", panels.volatility, dashboard_sql.VOLATILITY_1M),
        ("volume-anomaly", panels.volume_anomaly, dashboard_sql.VOLUME_ANOMALY),
        ("last-price", panels.last_price, dashboard_sql.LAST_PRICE),
        ("tiles", live.tiles, live_sql.DASHBOARD_TILES),
        ("dashboard", None, dashboard_sql.DASHBOARD_REFRESH),
        ("whales", panels.whales, dashboard_sql.WHALES),
    ],
    ids=["volatility", "volume-anomaly", "last-price", "tiles", "dashboard", "whales"],
)
def test_panel_matches_sql_after_each_out_of_order_batch(spark, work, name, shape, sql):
    rows = odd_tables.trades()
    for batch in (rows[:40], rows[40:-3], rows[-3:]):
        add_rows(work, "trades", batch)
        assert_same_rows(run_panel(spark, work, name, shape)[0], run_sql(sql, work))


@pytest.mark.parametrize(
    ("name", "shape", "sql"),
    [
        ("pressure", panels.pressure, dashboard_sql.PRESSURE_1M),
        ("tiles", live.tiles, live_sql.DASHBOARD_TILES),
        ("dashboard", None, dashboard_sql.DASHBOARD_REFRESH),
    ],
    ids=["pressure", "tiles", "dashboard"],
)
def test_retry_after_failed_write_does_not_double_count(
    spark, work, fail_once, name, shape, sql
):
    add_rows(work, "trades", [trade(1, 0), trade(2, MINUTE_MS)])
    output_before = run_panel(spark, work, name, shape)[0].toArrow()
    add_rows(work, "trades", [trade(3, MINUTE_MS), trade(4, 31 * MINUTE_MS)])
    fail_once(
        Table, "_write", lambda table, *_: table.path.startswith(f"{work}/output")
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        run_panel(spark, work, name, shape)
    assert_same_rows(read_panel(spark, work, name, shape), output_before)
    assert_same_rows(run_panel(spark, work, name, shape)[0], run_sql(sql, work))


def test_new_trade_rewrites_only_its_hour_partition_and_state_uses_rocksdb(spark, work):
    add_rows(work, "trades", [trade(hour, hour * HOUR_MS) for hour in range(3)])
    run_panel(spark, work, "volatility", panels.volatility)
    files_before = read_data_files(f"{work}/output")
    add_rows(work, "trades", [trade(9, HOUR_MS + 1)])
    run_panel(spark, work, "volatility", panels.volatility)
    changed_paths = files_before.keys() ^ read_data_files(f"{work}/output").keys()
    assert {path.split("/")[0] for path in changed_paths} == {"hour=2024-03-01-01"}
    assert "RocksDBStateStoreProvider" in Path(work, "checkpoint/offsets/0").read_text()


def test_sliding_window_writes_only_new_minutes_and_evicts_old_trades(spark, work):
    def process_batch(*trades):
        add_rows(work, "trades", trades)
        run_panel(spark, work, "tiles", live.tiles)
        return read_data_files(f"{work}/checkpoint/recent")

    initial_files = process_batch(trade(1, 0), trade(2, 20 * MINUTE_MS))
    assert initial_files.items() < process_batch(trade(3, 21 * MINUTE_MS)).items()
    process_batch(trade(4, 51 * MINUTE_MS), trade(5, 0))
    assert values(spark.read.parquet(f"{work}/checkpoint/recent"), "trade_id") == [3, 4]


def test_closed_bucket_is_emitted_once_and_evicted_from_state(spark, work):
    def process_batch(*event_times_ms):
        add_rows(work, "trades", [trade(1, ms) for ms in event_times_ms])
        closed_df, query = run_panel(spark, work, "closed-volumes", live.closed_volumes)
        open_bucket_count = sum(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        )
        rows = as_dicts(closed_df.select("bucket_width", "bucket_start", "trade_count"))
        return sorted(tuple(row.values()) for row in rows), open_bucket_count

    assert process_batch(0, 5 * MINUTE_MS + 999) == ([], 3)
    assert process_batch(5 * MINUTE_MS - 1, 5 * MINUTE_MS + 1000) == (
        [("5m", timestamp_at(0), 2)],
        2,
    )
    closed_buckets = [
        ("1h", timestamp_at(0), 4),
        ("5m", timestamp_at(0), 2),
        ("5m", timestamp_at(5 * MINUTE_MS), 2),
    ]
    assert process_batch(61 * MINUTE_MS) == (closed_buckets, 2)


def test_dedup_state_persists_across_restarts_and_failures(spark, work, fail_once):
    rows = sorted(
        odd_tables.trade_messages(), key=lambda m: (m["arrived_at"], m["message_id"])
    )

    def run_dedup():
        messages = stream_table(spark, work, "trade_messages")
        runner.monitor_queries(
            dedup.start_dedup(messages, f"{work}/output", f"{work}/checkpoint")
        )

    add_rows(work, "trade_messages", rows[:1800])
    run_dedup()
    add_rows(work, "trade_messages", rows[1800:])
    fail_once(Folder, "write_note", lambda _, name, line: "done" in name)
    with pytest.raises(StreamingQueryException, match="outage"):
        run_dedup()
    run_dedup()
    add_rows(work, "trade_messages", [rows[-1] | {"message_id": 10**6}])
    run_dedup()
    deduplicated_df = dedup.deduplicated_messages_table(spark, f"{work}/output").read()
    assert_same_rows(deduplicated_df, run_sql(live_sql.FIRST_ARRIVALS, work))
