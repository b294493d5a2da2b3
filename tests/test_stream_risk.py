from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, odd_tables
from tests.brute_force import assert_indicators, second
from tests.comparing import read_data_files, values
from tests.made_up import DAY_MS, MIDNIGHT_MS, add_rows, message, payload, record
from tickweir.jobs.indicators import backfill_day
from tickweir.operators import risk
from tickweir.sinks.stores import IndicatorStore, alert_store, record_quarantine
from tickweir.sinks.table import Table
from tickweir.sources.tables import read_table, stream_table
from tickweir.sources.topics import open_topic_log
from tickweir.streaming import runner
from tickweir.streaming.risk import (
    late_messages,
    message_trades,
    start_message_scoring,
    start_topic_scoring,
    topic_indicator_store,
)
from tickweir.streaming.scorer import ScoringSettings, Watermark


def score(spark, work_dir, totals=None, **options):
    """Score the unprocessed messages and return all stored indicators."""
    stream = stream_table(spark, work_dir, "trade_messages")
    paths = {
        "indicators_path": f"{work_dir}/indicators",
        "late_path": f"{work_dir}/late",
    }
    counters = runner.monitor_queries(
        start_message_scoring(stream, f"{work_dir}/checkpoint", **paths, **options)
    )
    if totals is not None:
        totals.update(counters)
    return IndicatorStore(spark, f"{work_dir}/indicators").read()


def expected_emitted_scores(rows):
    watermark = max(map(second, rows))
    scores = brute_force.indicators(rows)
    return {
        row["message_id"]: scores[row["message_id"]]
        for row in rows
        if second(row) < watermark
    }


def make_out_of_order_messages(count):
    rng = Random(1)
    return [
        message(
            n,
            n // 7 * 1000 + rng.randrange(1000),
            rng.choice([None, *[str(rng.gauss(100, 1))] * 20]),
            symbol=rng.choice(["BTCUSDT"] * 5 + ["", "ETHUSDT"]),
        )
        for n in range(count)
    ]


def test_restart_restores_history_and_pending_trades_without_rereading(spark, work):
    rows = make_out_of_order_messages(2500)
    for start, end in [(0, 3), (3, 2200), (2200, 2500)]:
        add_rows(work, "trade_messages", rows[start:end])
        assert_indicators(score(spark, work), expected_emitted_scores(rows[:end]))
        # Corrupt the processed input files so any attempt to reread them fails.
        for path in Path(work, "trade_messages.parquet").iterdir():
            path.write_bytes(b"broken")

    files_before = read_data_files(f"{work}/indicators")
    score(spark, work)
    assert read_data_files(f"{work}/indicators") == files_before


def test_writes_are_exactly_once_after_failure_between_sinks(spark, work, fail_once):
    rows = make_out_of_order_messages(600)
    paths = {"alerts_path": f"{work}/alerts", "trades_path": f"{work}/trades"}
    add_rows(work, "trade_messages", rows[:300])
    score(spark, work, **paths)

    add_rows(work, "trade_messages", rows[300:])
    fail_once(
        Table, "append_once", lambda table, *_: table.path == paths["alerts_path"]
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        score(spark, work, **paths)

    expected = expected_emitted_scores(rows)
    assert_indicators(score(spark, work, **paths), expected)
    alert_ids = sorted(
        n for n, (abs_z, threshold) in expected.items() if abs_z and abs_z > threshold
    )
    assert (
        values(alert_store(spark, paths["alerts_path"]).read(), "message_id")
        == alert_ids
    )
    priced_ids = [row["message_id"] for row in rows if row["price"]]
    assert (
        values(message_trades(spark, paths["trades_path"]).read(), "message_id")
        == priced_ids
    )


def test_per_symbol_watermark_is_independent_of_batch_boundaries(spark, work):
    rows = sorted(
        odd_tables.trade_messages(), key=lambda m: (m["arrived_at"], m["message_id"])
    )
    watermarks = defaultdict(int)
    on_time = []
    late = []
    for row in filter(brute_force.is_scorable, rows):
        (late if second(row) < watermarks[row["symbol"]] else on_time).append(row)
        watermarks[row["symbol"]] = max(watermarks[row["symbol"]], second(row))
    scores = brute_force.indicators(on_time)
    emitted_ids = [
        row["message_id"] for row in on_time if second(row) < watermarks[row["symbol"]]
    ]

    totals = Counter()
    settings = ScoringSettings(watermark=Watermark.PER_SYMBOL)
    for batch in (rows[:700], rows[700:1900], rows[1900:]):
        add_rows(work, "trade_messages", batch)
        stored = score(spark, work, totals, settings=settings)

    assert_indicators(
        stored, {message_id: scores[message_id] for message_id in emitted_ids}
    )
    late_ids = values(late_messages(spark, f"{work}/late").read(), "message_id")
    assert late_ids == sorted(row["message_id"] for row in late)
    assert totals == {"late": len(late)}


@pytest.mark.parametrize(
    ("watermark", "late"),
    [(Watermark.SHARED, {3}), (Watermark.SHARED_STRICT, {3, 4, 5})],
)
def test_shared_watermarks_quarantine_late_and_invalid_records(
    spark, work, watermark, late
):
    def make_trade(offset, ms, symbol="BTCUSDT"):
        return record(
            offset, payload(symbol=symbol, trade_time=MIDNIGHT_MS + ms), ms=20_000
        )

    batch1 = [make_trade(1, 5000), make_trade(2, 10_000)]
    batch2 = [
        make_trade(3, 4000),
        make_trade(4, 9999),
        make_trade(5, 0, "SLOW"),
        make_trade(6, 10_000),
    ]
    batch2 += [
        make_trade(7, 11_000),
        record(8, "pong"),
        record(9, payload(symbol=None)),
    ]
    batch2 += [record(10, payload(trade_time=str(MIDNIGHT_MS)))]
    paths = (f"{work}/indicators", f"{work}/rejects", f"{work}/checkpoint")
    settings = ScoringSettings(watermark=watermark)
    for batch in (batch1, batch2):
        add_rows(work, "topic_records", batch)
        runner.monitor_queries(
            start_topic_scoring(open_topic_log(spark, work), *paths, settings=settings)
        )

    stored = topic_indicator_store(spark, paths[0]).read()
    assert values(stored, "record_offset") == sorted({1, 2, 3, 4, 5, 6} - late)
    rejects = (
        record_quarantine(spark, paths[1]).read().select("record_offset", "reason")
    )
    invalid_reasons = {8: "unreadable", 9: "no_symbol", 10: "no_trade_time"}
    assert dict(rejects.collect()) == dict.fromkeys(late, "late") | invalid_reasons


@pytest.mark.parametrize("batch_size", [900, 350])
def test_strict_watermark_advances_per_record_unless_future_dated(
    spark, work, batch_size
):
    rng = Random(2)
    rows = make_out_of_order_messages(900)
    for row in rng.sample(rows, 150):
        row["trade_time"] -= rng.randrange(60_000)
    future_row = rows[100]
    future_row["trade_time"] += DAY_MS
    fields = [
        {key: row[key] for key in ("symbol", "price", "trade_time")} for row in rows
    ]
    records = [
        record(n, payload(**f), ms=n // 7 * 1000 + 999) for n, f in enumerate(fields)
    ]

    on_time = []
    for row in rows:
        if row is not future_row and all(
            second(row) >= second(last) for last in on_time[-1:]
        ):
            on_time.append(row)
    paths = (f"{work}/indicators", f"{work}/rejects", f"{work}/checkpoint")
    totals = Counter()
    settings = ScoringSettings(watermark=Watermark.SHARED_STRICT)
    for start in range(0, len(records), batch_size):
        add_rows(work, "topic_records", records[start : start + batch_size])
        totals += runner.monitor_queries(
            start_topic_scoring(open_topic_log(spark, work), *paths, settings=settings)
        )
    assert_indicators(
        topic_indicator_store(spark, paths[0]).read(),
        expected_emitted_scores(on_time),
        key="record_offset",
    )
    assert totals["late"] == len(rows) - len(on_time) - 1 > 100


def test_idle_symbol_history_is_retained_without_rescoring(spark, work, monkeypatch):
    rows = [
        message(n, 1000 * n, str(n % 7), symbol="AB"[20 <= n < 45]) for n in range(50)
    ]
    add_rows(work, "trade_messages", rows[:40])
    score(spark, work)

    scored_symbols, original_score = [], risk.score

    def score_spy(trades, *args):
        scored_symbols.append(set(values(trades, "symbol")))
        return original_score(trades, *args)

    monkeypatch.setattr(risk, "score", score_spy)
    for batch in (rows[40:45], rows[45:]):
        add_rows(work, "trade_messages", batch)
        stored = score(spark, work)
    assert scored_symbols == [{"B"}, {"A", "B"}]
    assert_indicators(stored, expected_emitted_scores(rows))


def test_backfill_between_runs_does_not_create_duplicates(spark, work):
    rows = make_out_of_order_messages(90)
    add_rows(work, "trade_messages", rows[:40])
    score(spark, work)
    add_rows(work, "trade_messages", rows[40:])
    store = IndicatorStore(spark, f"{work}/indicators")
    backfill_day(store, read_table(spark, work, "trade_messages"), date(2024, 3, 1))
    assert_indicators(store.read(), expected_emitted_scores(rows[:40]))
    assert_indicators(score(spark, work), expected_emitted_scores(rows))


def test_topic_indicator_store_rejects_backfill_from_messages(spark, work, odd_dir):
    times = [MIDNIGHT_MS, MIDNIGHT_MS + 5000]
    add_rows(
        work,
        "topic_records",
        [record(n, payload(trade_time=t)) for n, t in enumerate(times)],
    )
    paths = (f"{work}/indicators", f"{work}/rejects", f"{work}/checkpoint")
    runner.monitor_queries(start_topic_scoring(open_topic_log(spark, work), *paths))
    messages = read_table(spark, odd_dir, "trade_messages")
    with pytest.raises(ValueError, match="not scored from messages"):
        backfill_day(IndicatorStore(spark, paths[0]), messages, date(2024, 3, 1))
    assert values(topic_indicator_store(spark, paths[0]).read(), "record_offset") == [0]
