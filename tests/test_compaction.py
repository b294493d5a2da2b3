from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import assert_indicators
from tests.comparing import assert_same_rows, read_data_files
from tests.made_up import DAY_MS, add_rows, message
from tests.test_stream_risk import expected_emitted_scores
from tickweir import commands
from tickweir.jobs.compaction import compact, build_report
from tickweir.jobs.indicators import backfill_day, rebuild
from tickweir.sinks.stores import IndicatorStore
from tickweir.sources.tables import read_table, stream_table
from tickweir.streaming import runner
from tickweir.streaming.risk import start_message_scoring, topic_indicator_store


def run_scoring_stream(spark, work, output_subdir):
    stream_df = stream_table(spark, work, "trade_messages")
    runner.monitor_queries(
        start_message_scoring(
            stream_df, f"{work}/checkpoint", indicators_path=f"{work}/{output_subdir}"
        )
    )


@pytest.fixture
def fragments(spark, work):
    """Return a store of synthetic indicators for one high-volume symbol, split across 60 files."""
    store = topic_indicator_store(spark, f"{work}/store")
    store.append(
        spark.range(60_000, numPartitions=60).selectExpr(
            "'t' topic",
            "0L partition_id",
            "id record_offset",
            "'007' symbol",
            "rand(1) price",
            "rand(2) risk_score",
            "rand(3) dynamic_threshold",
            "timestamp_seconds(id) event_time",
        )
    )
    return store


def test_files_are_near_target_size_and_rerun_is_noop(spark, work, fragments):
    source_files = read_data_files(fragments.path)
    compacted = compact(spark, fragments.path, f"{work}/copy", file_bytes=500_000)
    output_files = read_data_files(compacted.path)
    _, *full_file_sizes = sorted(map(len, output_files.values()))
    assert len(full_file_sizes) >= 3 and all(
        400_000 < size < 600_000 for size in full_file_sizes
    )
    assert_same_rows(compacted.read(), fragments.read())
    (row,) = build_report(fragments, compacted).collect()
    assert (row.symbol, row.files_before, row.files_after) == (
        "007",
        60,
        len(output_files),
    )

    commands.compact(spark, indicators=fragments.path, output=compacted.path)
    assert (
        read_data_files(compacted.path) == output_files
        and read_data_files(fragments.path) == source_files
    )


def test_rerun_completes_interrupted_compaction(
    spark, work, fragments, crash_in_commit
):
    crash_in_commit(f"{work}/copy", "*/*/part-????[02468]-*")
    with pytest.raises(RuntimeError, match="crash"):
        compact(spark, fragments.path, f"{work}/copy", file_bytes=500_000)
    assert 0 < topic_indicator_store(spark, f"{work}/copy").read().count() < 60_000
    assert_same_rows(
        compact(spark, fragments.path, f"{work}/copy").read(), fragments.read()
    )


def test_stream_resumes_on_compacted_store_after_failed_commit(
    spark, work, crash_in_commit
):
    rng = Random(1)
    rows = [
        message(n, n * 1000, str(rng.random()), symbol="AB"[n % 2]) for n in range(90)
    ]
    add_rows(work, "trade_messages", rows[:60])
    crash_in_commit(f"{work}/store", "symbol=A/*/part-*")
    with pytest.raises(StreamingQueryException):
        run_scoring_stream(spark, work, "store")
    compacted = compact(spark, f"{work}/store", f"{work}/copy")
    add_rows(work, "trade_messages", rows[60:])
    run_scoring_stream(spark, work, "copy")
    assert_indicators(compacted.read(), expected_emitted_scores(rows))


def test_backfill_succeeds_unless_compacted_across_days(spark, work):
    add_rows(work, "trade_messages", [message(n, n * DAY_MS // 2) for n in range(6)])
    messages_df = read_table(spark, work, "trade_messages")
    store = IndicatorStore(spark, f"{work}/store")
    rebuild(store, messages_df)
    daily_store = compact(spark, store.path, f"{work}/daily")
    backfill_day(daily_store, messages_df, date(2024, 3, 2))
    assert_same_rows(daily_store.read(), store.read())
    merged_store = compact(spark, store.path, f"{work}/merged", across_days=True)
    assert (
        len(read_data_files(daily_store.path)),
        len(read_data_files(merged_store.path)),
    ) == (3, 1)
    with pytest.raises(ValueError, match="across days"):
        backfill_day(merged_store, messages_df, date(2024, 3, 2))


def test_rejects_conflicting_output_path_or_missing_source(spark, work):
    add_rows(work, "trade_messages", [message(1, 0)])
    rebuild(
        IndicatorStore(spark, f"{work}/store"),
        read_table(spark, work, "trade_messages"),
    )
    for output in ("store", "store/inside", "trade_messages.parquet"):
        with pytest.raises(ValueError, match="copy"):
            compact(spark, f"{work}/store", f"{work}/{output}")
    with pytest.raises(ValueError, match="no indicator store"):
        compact(spark, f"{work}/mistyped", f"{work}/copy")
