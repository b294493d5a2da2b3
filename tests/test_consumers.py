"""Tests for consumer groups. All records and frames in this module are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import values
from tests.made_up import (
    DAY_MS,
    MIDNIGHT_MS,
    add_rows,
    make_commit,
    envelope,
    make_frame,
    payload,
    record,
)
from tickweir.operators.broker import consumer_lag
from tickweir.sinks.table import Table
from tickweir.sources.tables import read_table, stream_table
from tickweir.sources.topics import LATEST, Subscription, TopicFolders, open_topic_log
from tickweir.streaming import runner
from tickweir.streaming.consumers import (
    ConsumerGroup,
    run_consumer_groups,
    init_commit_log,
)
from tickweir.streaming.end_to_end import Layout
from tickweir.streaming.ingest import start_ingest
from tickweir.streaming.landing import landed_table, start_landing
from tickweir.streaming.risk import topic_indicator_store


def make_landing_group(spark, work, source=None):
    commit_log = init_commit_log(
        read_table(spark, work, "offset_commits"), f"{work}/commits"
    )
    return ConsumerGroup(source or open_topic_log(spark, work), commit_log, "landing")


def run_landing(spark, work, checkpoint, source=None):
    paths = (f"{work}/trades", f"{work}/rejects", f"{work}/{checkpoint}")
    runner.monitor_queries(
        make_landing_group(spark, work, source).start(start_landing, *paths)
    )
    return landed_table(spark, f"{work}/trades").read()


def test_offsets_are_committed_only_after_trades_are_written(spark, work, fail_once):
    add_rows(work, "topic_records", [record(offset, payload()) for offset in range(5)])
    add_rows(
        work,
        "offset_commits",
        [make_commit(1, "btcusdt", 4), make_commit(2, "btcusdt", 2)],
    )
    fail_once(Table, "append_once", lambda table, *_: table.path == f"{work}/trades")
    with pytest.raises(StreamingQueryException, match="outage"):
        run_landing(spark, work, "first")
    assert values(make_landing_group(spark, work).resumed_at, "next_offset") == [2]
    assert values(run_landing(spark, work, "first"), "record_offset") == [2, 3, 4]
    assert values(make_landing_group(spark, work).resumed_at, "next_offset") == [5]
    assert values(run_landing(spark, work, "second"), "record_offset") == [2, 3, 4]


def test_group_started_at_latest_resumes_from_that_offset(spark, work):
    add_rows(
        work, "offset_commits", [make_commit(1, "btcusdt", 99, ms=50_000 * DAY_MS)]
    )
    for offset in (0, 1):
        add_rows(work, "topic_records", [record(offset, payload())])
        landed_df = run_landing(spark, work, f"checkpoint-{offset}")
    assert values(landed_df, "record_offset") == [1]


def test_resume_skips_only_consumed_offsets_regardless_of_timestamp(
    spark, work, capsys
):
    add_rows(
        work,
        "topic_records",
        [record(n, payload(), ms=ms) for n, ms in enumerate([1, 9, 5])],
    )
    add_rows(work, "offset_commits", [make_commit(1, "btcusdt", 1)])
    subscription = Subscription(positions=make_landing_group(spark, work).resumed_at)
    stream = open_topic_log(spark, work).stream(subscription, f"{work}/probe")
    query = runner.start_query(
        stream.writeStream.format("noop"), "probe", f"{work}/probe", False
    )
    runner.monitor_queries(query)
    query.explain()
    assert "PushedFilters: [IsNotNull(appended_at)" in capsys.readouterr().out

    assert values(run_landing(spark, work, "checkpoint"), "record_offset") == [1, 2]
    add_rows(
        work,
        "topic_records",
        [record(3, payload(), ms=-DAY_MS), record(0, payload(), "new")],
    )
    assert values(run_landing(spark, work, "checkpoint"), "record_offset") == [
        0,
        1,
        2,
        3,
    ]


def test_frames_with_non_monotonic_ids_land_exactly_once(spark, work):
    topics = TopicFolders(spark, f"{work}/topics")
    latest_paths = [
        f"{work}/latest/{name}" for name in ("trades", "rejects", "checkpoint")
    ]
    add_rows(work, "offset_commits", [])
    for ids in ([100], [5, 101, 6]):
        add_rows(
            work,
            "feed_frames",
            [make_frame(n, envelope(t=n), ms) for ms, n in enumerate(ids)],
        )
        frames = stream_table(spark, work, "feed_frames")
        runner.monitor_queries(
            start_ingest(frames, topics, f"{work}/junk", f"{work}/ingest")
        )
        runner.monitor_queries(
            start_landing(
                topics, *latest_paths, subscription=Subscription(start=LATEST)
            )
        )
        resumed_df = run_landing(spark, work, f"checkpoint-{len(ids)}", topics)
    for landed_df in (resumed_df, landed_table(spark, latest_paths[0]).read()):
        assert sorted(landed_df["record_offset", "trade_id"].collect()) == [
            (1, 5),
            (2, 101),
            (3, 6),
        ]


def test_both_groups_reach_zero_lag_after_one_fails(spark, work, fail_once):
    trade_times = [MIDNIGHT_MS + 1000 * i for i in range(5)]
    add_rows(
        work,
        "topic_records",
        [record(n, payload(trade_time=t)) for n, t in enumerate(trade_times)],
    )
    commits = [
        make_commit(1, "btcusdt", 3),
        make_commit(2, "btcusdt", 1, group_name="risk"),
    ]
    add_rows(work, "offset_commits", commits)
    layout = Layout(f"{work}/root")
    source = open_topic_log(spark, work)
    commit_log = init_commit_log(
        read_table(spark, work, "offset_commits"), layout.commits
    )

    def get_lag_by_group():
        lag_df = consumer_lag(
            source.read(), read_table(spark, layout.root, "offset_commits")
        )
        return dict(lag_df.select("group_name", "unread_records").collect())

    fail_once(
        Table, "append_once", lambda table, *_: table.path == layout.indicators, times=2
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        run_consumer_groups(source, commit_log, layout)
    assert get_lag_by_group() == {"landing": 0, "risk": 4}
    assert run_consumer_groups(source, commit_log, layout, retries=1) == {"received": 4}
    assert get_lag_by_group() == {"landing": 0, "risk": 0}
    assert values(landed_table(spark, layout.trades).read(), "record_offset") == [3, 4]
    assert values(
        topic_indicator_store(spark, layout.indicators).read(), "record_offset"
    ) == [1, 2, 3]
    assert run_consumer_groups(source, commit_log, Layout(f"{work}/again")) == {}
    assert len(list(Path(work, "offset_commits.parquet").iterdir())) == 1
