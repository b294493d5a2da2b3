"""Tests for trade landing. All records are synthetic, and many are deliberately malformed."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from tests import odd_tables
from tests.comparing import as_dicts, assert_same_rows, read_data_files, run_sql, values
from tests.made_up import (
    ABSENT,
    DAY_MS,
    MIDNIGHT_MS,
    add_rows,
    timestamp_at,
    message,
    payload,
    record,
    trade,
)
from tickweir.functions.clock import EPOCH, MAX_EPOCH_MS
from tickweir.jobs import trades as trade_jobs
from tickweir.operators.landing import coerce
from tickweir.plans import landing, landing_sql
from tickweir.sinks.stores import trade_store
from tickweir.sinks.table import Table
from tickweir.sources.tables import read_table
from tickweir.sources.topics import LATEST, Subscription, open_topic_log
from tickweir.streaming import runner
from tickweir.streaming.landing import landed_table, start_landing

LINE_PROTOCOL_PATTERN = re.compile(
    r"trades,symbol=(.*) price=(\S+),quantity=(\S+),is_buyer_maker=([01])i (-?\d+)"
)


def parsed_line(line):
    symbol, price, quantity, is_buyer_maker, epoch_ns = LINE_PROTOCOL_PATTERN.fullmatch(
        line
    ).groups()
    return symbol, float(price), float(quantity), int(is_buyer_maker), int(epoch_ns)


def line_values(row):
    epoch_us = (row["traded_at"].replace(tzinfo=EPOCH.tzinfo) - EPOCH) // timedelta(
        microseconds=1
    )
    return (
        row["symbol"].upper(),
        row["price"],
        row["quantity"],
        row["is_buyer_maker"],
        epoch_us * 1000,
    )


def test_coerce_defaults_missing_fields_and_sets_reason_for_invalid_ones(spark, work):
    cases = [
        ({"price": ABSENT}, "price", 0.0),
        ({"price": 12}, "price", 12.0),
        ({"price": " +1.5e2 "}, "price", 150.0),
        ({"symbol": ABSENT}, "symbol", "UNKNOWN"),
        ({"symbol": " éth "}, "symbol", " ÉTH "),
        ({"trade_time": ABSENT}, "traded_at", timestamp_at(77)),
        ({"trade_time": MIDNIGHT_MS + 1.9}, "traded_at", timestamp_at(1)),
        ({"trade_time": str(MIDNIGHT_MS + 2)}, "traded_at", timestamp_at(2)),
        ({"trade_time": -0.5}, "traded_at", EPOCH),
        ({"trade_time": MAX_EPOCH_MS}, "reason", None),
        ({"trade_time": MAX_EPOCH_MS + 1}, "reason", "write_failed"),
        ({"trade_time": "9" * 30}, "reason", "write_failed"),
        ({"trade_time": -1}, "reason", "write_failed"),
        ({"symbol": None}, "reason", "write_failed"),
        ({"symbol": 5, "price": None}, "reason", "invalid_field"),
        ({"trade_time": "1.5"}, "reason", "invalid_field"),
        ({"trade_time": True}, "reason", "invalid_field"),
        ({"quantity": "NaN"}, "reason", "invalid_field"),
    ]
    for flag in (
        ABSENT,
        None,
        False,
        0,
        -0.0,
        "",
        [],
        {},
        True,
        "false",
        "0",
        2,
        [0],
        {"a": 0},
    ):
        is_truthy = flag is not ABSENT and bool(flag)
        cases.append(({"is_buyer_maker": flag}, "is_buyer_maker", is_truthy))
    rows = [
        record(n, payload(**overrides), ms=77)
        for n, (overrides, _, _) in enumerate(cases)
    ]
    add_rows(work, "topic_records", rows)

    coerced = as_dicts(
        coerce(read_table(spark, work, "topic_records")).orderBy("record_offset")
    )
    for row, (overrides, column, expected) in zip(coerced, cases, strict=True):
        assert row[column] == expected, overrides
        assert column == "reason" or row["reason"] is None, overrides


def test_latest_starting_offset_applies_only_to_first_run(spark, work):
    paths = (f"{work}/trades", f"{work}/rejects", f"{work}/checkpoint")
    subscription = Subscription(prefix="crypto_trades_", start=LATEST)
    batches = [
        [record(0, payload()), record(1, payload())],
        [record(2, payload()), record(3, "pong"), record(9, payload(), topic="other")],
        [
            record(4, payload(trade_time=MIDNIGHT_MS - 1)),
            record(0, payload(), "newcoin"),
        ],
    ]
    totals = Counter()
    for batch in batches:
        add_rows(work, "topic_records", batch)
        query = start_landing(
            open_topic_log(spark, work), *paths, subscription=subscription
        )
        totals += runner.monitor_queries(query)

    assert totals == {"consumed": 4, "landed": 3}
    assert values(landed_table(spark, paths[0]).read(), "record_offset") == [0, 2, 4]
    partitions = {path.split("/")[0] for path in read_data_files(paths[0])}
    assert partitions == {"day=2024-02-29", "day=2024-03-01"}


def test_line_protocol_export_round_trips_trades(spark, odd_dir, work):
    complete_trades = [
        r for r in odd_tables.trades() if None not in (r["price"], r["quantity"])
    ]
    expected = sorted(map(line_values, complete_trades))
    lines = values(landing.line_protocol_export(spark, odd_dir), "line")
    assert sorted(map(parsed_line, lines)) == expected

    trades = read_table(spark, odd_dir, "trades")
    trade_jobs.export_line_protocol(trades, f"{work}/lines")
    assert (
        sorted(
            b"".join(read_data_files(f"{work}/lines").values()).decode().splitlines()
        )
        == lines
    )
    with pytest.raises(AnalysisException, match="already exists"):
        trade_jobs.export_line_protocol(trades, f"{work}/lines")


def test_line_protocol_stream_round_trips_landed_trades(spark, odd_dir):
    lines = values(landing.stream_line_protocol(spark, odd_dir), "line")
    landed_trades = run_sql(landing_sql.LANDED_TRADES, odd_dir).to_pylist()
    assert sorted(map(parsed_line, lines)) == sorted(map(line_values, landed_trades))


@pytest.mark.parametrize(
    "job", [trade_jobs.rewrite_without_replays, trade_jobs.store_rollups]
)
def test_rerun_overwrites_output(spark, work, job):
    add_rows(work, "trades", [trade(1, 0), trade(1, 0), trade(2, -DAY_MS)])
    trades = read_table(spark, work, "trades")
    subset_df = trades.filter("trade_id = 1")
    job(trades, f"{work}/output")
    assert_same_rows(
        job(subset_df, f"{work}/output").read(), job(subset_df, f"{work}/fresh").read()
    )


def test_merge_rewrites_only_changed_partitions_and_recovers_from_failure(
    spark, work, fail_once
):
    existing_trades = [
        trade(1, 0),
        trade(2, DAY_MS),
        trade(2, DAY_MS),
        trade(3, 2 * DAY_MS),
    ]
    existing_trades += [trade(None, 2 * DAY_MS), trade(4, 3 * DAY_MS)]
    replayed_messages = [
        message(1, 0),
        message(2, 2 * DAY_MS, symbol="btcusdt"),
        message(3, 0, "n/a"),
    ]
    replayed_messages += [
        message(4, 3 * DAY_MS, "6"),
        message(5, 3 * DAY_MS, "7", trade_id=4),
    ]
    add_rows(work, "trades", existing_trades)
    add_rows(work, "trade_messages", replayed_messages)
    table = trade_store(spark, f"{work}/table")
    table.overwrite(read_table(spark, work, "trades"))
    first_day_files = read_data_files(f"{table.path}/day=2024-03-01")

    def run_merge():
        messages = read_table(spark, work, "trade_messages")
        return trade_jobs.merge_messages(table, messages, f"{work}/rejects")

    fail_once(Table, "_write", lambda target, *_: target is table)
    with pytest.raises(OSError, match="outage"):
        run_merge()
    run_merge()

    expected = [
        existing_trades[0],
        trade(2, 2 * DAY_MS),
        *existing_trades[3:5],
        trade(4, 3 * DAY_MS, 7.0),
    ]
    add_rows(f"{work}/expected", "trades", expected)
    assert_same_rows(
        table.read().drop("day"), read_table(spark, f"{work}/expected", "trades")
    )
    assert date(2024, 3, 2) not in values(table.read(), "day")
    assert read_data_files(f"{table.path}/day=2024-03-01") == first_day_files

    merged_files = read_data_files(table.path)
    assert run_merge() == []
    assert read_data_files(table.path) == merged_files
    assert values(spark.read.parquet(f"{work}/rejects"), "message_id") == [3]
