import json
import math
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import values
from tests.made_up import (
    MIDNIGHT_MS,
    add_rows,
    make_commit,
    envelope,
    make_frame,
    message,
    trade,
)
from tickweir import cli
from tickweir.sinks.snapshots import SnapshotStore
from tickweir.sinks.table import Table
from tickweir.streaming import end_to_end, runner
from tickweir.streaming.live import DASHBOARD_POINTS_SCHEMA


@pytest.fixture
def run(spark, work, capsys):
    """Run a CLI command, expanding ``~`` to the test's directory, and return its stdout."""

    def run_command(command):
        argv = [arg.replace("~", work) for arg in command.split()]
        cli.execute(spark, cli.build_parser().parse_args(argv))
        return capsys.readouterr().out

    return run_command


def make_frames(frame_ids):
    return [
        make_frame(n, envelope(t=n, p=str(100 + n), T=MIDNIGHT_MS + 1000 * n), n)
        for n in frame_ids
    ]


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_jobs_consume_upstream_outputs(spark, work, run, fail_once):
    add_rows(work, "feed_frames", [*make_frames(range(1, 5)), make_frame(5, "pong")])
    add_rows(work, "trade_messages", [message(4, 4000, "7")])

    fail_once(Table, "append_once")
    stdout = run(
        "ingest-feed --frames ~/feed_frames.parquet --topics ~/topics --topic-prefix t_ "
        "--quarantine ~/q1 --checkpoint ~/c1 --retries 1"
    )
    assert json.loads(stdout) == {"published": 4, "rejected": 1}

    source_args = "--topics ~/topics --topic-prefix t_"
    run(
        f"score-topics {source_args} --indicators ~/risk --quarantine ~/q2 --checkpoint ~/c2"
    )
    assert values(spark.read.parquet(f"{work}/risk"), "price") == [101, 102, 103]
    run(
        f"land {source_args} --trades ~/trades.parquet --quarantine ~/q3 --checkpoint ~/c3"
    )
    run(
        "merge --messages ~/trade_messages.parquet --trades ~/trades.parquet --quarantine ~/q4"
    )
    merged_df = spark.read.parquet(f"{work}/trades.parquet").select(
        "price", "record_offset"
    )
    assert dict(merged_df.collect()) == {101: 0, 102: 1, 103: 2, 7: None}

    run(
        "live-panel --panel last-price --trades ~/trades.parquet --output ~/last --checkpoint ~/c4"
    )
    assert values(spark.read.parquet(f"{work}/last"), "price") == [7]
    run(
        "refresh-dashboard --trades ~/trades.parquet --until 2024-03-01T00:00:02 --save ~/points"
    )
    points_df = spark.read.parquet(f"{work}/points").filter("series = 'price'")
    assert values(points_df, "point_value") == [101, 102]
    assert "|BTCUSDT|4 " in run("run-query --name count_by_symbol --data ~")


def test_remaining_commands_write_expected_outputs(spark, work, run):
    add_rows(work, "feed_frames", make_frames([1, 2]))
    add_rows(
        work,
        "trade_messages",
        [message(n, 1000 * n, str(n), trade_id=1) for n in (1, 2, 3)],
    )
    add_rows(work, "trades", [trade(1, 0), trade(1, 0)])
    add_rows(work, "offset_commits", [make_commit(1, "btcusdt", 1)])
    messages_arg = "--messages ~/trade_messages.parquet"
    trades_arg = "--trades ~/trades.parquet"
    consumer_args = (
        "--commits ~/offset_commits.parquet --positions ~/positions --quarantine ~/q1"
    )
    run(f"republish {messages_arg} --topics ~/topics --label first")
    run("archive-topics --topics ~/topics --archive ~/archive")

    expected_counts = {
        "monitor-feed --frames ~/feed_frames.parquet --checkpoint ~/c1 --output": 1,
        "decode --topics ~/topics?maxFilesPerTrigger=1 --checkpoint ~/c2 --output": 3,
        "replay-archive --archive ~/archive --quarantine ~/q2 --checkpoint ~/c3 --output": 3,
        "land-lines --topics ~/topics --checkpoint ~/c4 --output": 3,
        f"land-from-commits --topics ~/topics {consumer_args} --checkpoint ~/c5 --trades": 2,
        f"score-messages {messages_arg} --checkpoint ~/c6 --alerts": 1,
        f"dedup {messages_arg} --checkpoint ~/c7 --output": 1,
        f"backfill {messages_arg} --day 2024-03-01 --indicators": 3,
        f"rewrite {trades_arg} --output": 1,
        f"roll-up {trades_arg} --output": 4,
        f"export-lines {trades_arg} --output": 2,
    }
    for index, (command, row_count) in enumerate(expected_counts.items()):
        run(f"{command} ~/output-{index}")
        file_format = "text" if "-lines" in command else "parquet"
        assert (
            spark.read.load(f"{work}/output-{index}", file_format).count() == row_count
        ), command

    stdout = run(
        "catch-up --topics ~/topics --commits ~/offset_commits.parquet --root ~/root"
    )
    assert json.loads(stdout) == {"consumed": 2, "landed": 2}
    run(
        f"live-dashboard {trades_arg} --checkpoint ~/c8 --output ~/points --pressure-symbols ETHUSDT"
    )
    points_df = SnapshotStore(spark, f"{work}/points", DASHBOARD_POINTS_SCHEMA).read()
    assert {"price", "buy_volume"} & set(values(points_df, "series")) == {"price"}


def test_only_continuous_jobs_retry_by_default(work, run, monkeypatch):
    retry_limits = []
    monkeypatch.setattr(
        cli, "with_retries", lambda job, retries: retry_limits.append(retries)
    )
    for options in ("", "--continuous", "--continuous --retries 0"):
        run(f"dedup --messages ~/in --output ~/out --checkpoint ~/checkpoint {options}")
    assert retry_limits == [0, math.inf, 0]


def test_continuous_mode_processes_new_frames_until_stopped(spark, work, run):
    layout = end_to_end.Layout(f"{work}/root")

    def wait_for_row_counts(counts):
        deadline = time.monotonic() + 180
        while not job.done() and time.monotonic() < deadline:
            time.sleep(1)
            if len(spark.streams.active) == 3:
                if [
                    row[1:]
                    for row in end_to_end.reconcile_row_counts(spark, layout).collect()
                ] == [counts]:
                    return
        pytest.fail(f"the stores never held {counts}")

    add_rows(work, "feed_frames", make_frames([1, 2]))
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            run, "run-all --frames ~/feed_frames.parquet --root ~/root --continuous"
        )
        try:
            wait_for_row_counts((2, 2, 1))
            add_rows(work, "feed_frames", make_frames([3, 4]))
            wait_for_row_counts((4, 4, 3))
        finally:
            for query in spark.streams.active:
                runner.stop(query)
    assert json.loads(job.result())["landed"] == 4
