"""Tests for ingestion. All frames are synthetic, and many are deliberately malformed."""

import gzip
import json
from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, odd_tables
from tests.comparing import as_dicts, assert_same_rows, read_data_files, run_sql, values
from tests.made_up import (
    ABSENT,
    MIDNIGHT_MS,
    add_rows,
    envelope,
    make_frame,
    payload,
    record,
)
from tickweir.defaults import SEND_RETRIES
from tickweir.operators import messages
from tickweir.operators.landing import coerce
from tickweir.operators.messages import FIELDS
from tickweir.plans import ingest, ingest_sql
from tickweir.sinks.stores import frame_quarantine, ingest_quarantine
from tickweir.sources.archive import write_archive
from tickweir.sources.tables import read_table, stream_table
from tickweir.sources.topics import TopicFolders
from tickweir.streaming import decoding, runner
from tickweir.streaming.ingest import start_ingest, start_ingest_metrics

# Valid JSON that exceeds the limits of Spark's built-in parser.
HUGE_VALUES = [
    "1." + "0" * 1200,
    json.dumps({"k" * 60_000: 1}),
    "[" * 50_000 + " ]" * 50_000,
]

PAYLOADS_BY_OUTCOME = {
    "published": [
        envelope(),
        envelope(p=None, q=None, T=None),
        envelope(s=ABSENT),
        envelope(s=""),
        envelope(extra={"deep": [1, {"s": 5}]}),
        f" \n{envelope()}\t ",
        '{"data":{"\\u0070":1,"q":1,"T":1},"stream":null}',
        *[envelope(x="?").replace('"?"', value) for value in HUGE_VALUES],
    ],
    "missing_fields": [
        envelope(p=ABSENT),
        envelope(q=ABSENT, Q="1"),
        envelope(T=ABSENT),
        '{"stream":"x","data":{}}',
        f'{{"stream":{HUGE_VALUES[0]},"data":{{}}}}',
    ],
    "other_error": [
        envelope(s=None),
        envelope(s=5, p=ABSENT),
        '{"stream":"x","data":null}',
        '{"stream":"x","data":[]}',
        '{"stream":"x","data":"{}"}',
        '["data",7,"stream"]',
        '"upstream database"',
        "null",
        "true",
        "-1.5e3",
        HUGE_VALUES[0],
        f'{{"stream":1,"data":{HUGE_VALUES[2]}}}',
        f'["data",{HUGE_VALUES[0]},"stream"]',
    ],
    "not_enveloped": [
        '{"result":null,"id":1}',
        '{"Stream":"x","data":{}}',
        '{"stream":"x"}',
        '[["stream"],["data"]]',
        f"[{envelope()}]",
        '"stream"',
        *HUGE_VALUES[1:],
    ],
    "bad_json": [
        "",
        " ",
        "pong",
        "{'stream':1}",
        '{"stream":1,}',
        "1,2",
        "1] [2",
        "01",
        envelope()[:-1],
        envelope() + "}",
        envelope() * 2,
        *[
            value + suffix
            for value in HUGE_VALUES
            for suffix in ("]", ",", " 1", '"', "{}")
        ],
        HUGE_VALUES[2][:-1],
        HUGE_VALUES[2].replace(" ", "NaN", 1),
        HUGE_VALUES[2].replace("]", "}", 1),
        envelope(s="A\tB").replace("\\t", "\t"),
    ],
}


def add_frames(work, payloads):
    add_rows(
        work,
        "feed_frames",
        [make_frame(frame_id, text) for frame_id, text in enumerate(payloads)],
    )


def test_frames_are_classified_by_first_matching_outcome(spark, work):
    add_frames(
        work, [text for payloads in PAYLOADS_BY_OUTCOME.values() for text in payloads]
    )
    rejects = dict(
        ingest.raw_rejects(spark, work).select("payload", "outcome").collect()
    )
    assert rejects == {
        p: o
        for o, payloads in PAYLOADS_BY_OUTCOME.items()
        for p in payloads
        if o != "published"
    }


def test_type_mismatch_nulls_only_the_affected_field(spark, work):
    cases = [
        ("trade_id", envelope(t=2**63 - 1), 2**63 - 1),
        ("trade_id", envelope(t=-(2**63)), -(2**63)),
        ("trade_id", envelope(t=0), 0),
        ("trade_id", envelope(t=2**63), None),
        ("trade_id", envelope(t=10**50), None),
        ("trade_id", envelope(t=7.0), None),
        ("trade_id", envelope().replace('"t":7', '"t":7e0'), None),
        ("trade_id", envelope(t="7"), None),
        ("price", envelope(p=100.5), None),
        ("price", envelope(p="1,5"), "1,5"),
        ("price", envelope(p='a":"b}'), 'a":"b}'),
        ("symbol", envelope(s=" é\\😀 "), " é\\😀 "),
        ("symbol", envelope(s="X").replace("X", "币:}"), "币:}"),
        ("symbol", envelope(s=":A"), ":A"),
        ("is_buyer_maker", envelope(m=False), False),
        ("is_buyer_maker", envelope(m="true"), None),
        ("is_buyer_maker", envelope(m="}"), None),
        ("is_buyer_maker", envelope(m=1), None),
    ]
    add_frames(work, [envelope(), *[text for _, text, _ in cases]])
    baseline, *rows = as_dicts(
        ingest.raw_normalize(spark, work).orderBy("frame_id").drop("frame_id")
    )
    assert None not in baseline.values()
    assert rows == [baseline | {column: value} for column, _, value in cases]


def test_decoding_ignores_leading_whitespace(spark, odd_dir):
    records = read_table(spark, odd_dir, "topic_records")
    padded_records = records.selectExpr("record_offset", "' ' || payload AS payload")
    assert_same_rows(
        *[messages.decode(df, "record_offset") for df in (records, padded_records)]
    )


def test_oversized_payloads_are_parsed(spark, work):
    base_payload = payload(price="?").replace('"?"', HUGE_VALUES[0])
    extra_values = [*HUGE_VALUES, "1", json.dumps("\n" * 21_000_000)]
    payloads = [
        base_payload,
        *(f'{base_payload[:-1]}, "x": {extra}}}' for extra in extra_values),
    ]
    payloads.append(base_payload.replace("true", HUGE_VALUES[2]))
    add_rows(work, "topic_records", [record(*pair) for pair in enumerate(payloads)])
    coerced_df = coerce(read_table(spark, work, "topic_records"))
    fields = coerced_df.select(
        "reason", "symbol", "price", "is_buyer_maker", "trade_id"
    )
    assert fields.collect() == [(None, "BTCUSDT", 1.0, 1, 7)] * len(payloads)


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark, work):
    rng, payloads = Random(1), []
    fuzz_tokens = [
        *'{}[]",:\\ \t\n0-+.eE/é😀\x00\x7f',
        "",
        "null",
        "true",
        "\\n",
        "\\u00e9",
        "9" * 20,
    ]
    for _ in range(20_000):
        text = rng.choice([payload(), payload().replace(" ", "")])
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fuzz_tokens) + text[pos + rng.randrange(3) :]
        payloads.append(text)
    add_rows(work, "topic_records", [record(*pair) for pair in enumerate(payloads)])
    decoded_df = messages.decode(read_table(spark, work, "topic_records"), "payload")
    for text, *fields in decoded_df.collect():
        assert fields == brute_force.decode(text), text


def test_ingest_metrics_report_published_and_rejected_counts(spark, work):
    add_frames(work, [envelope(), envelope(), "pong"])
    frames = stream_table(spark, work, "feed_frames")
    query = start_ingest_metrics(frames, f"{work}/counts", f"{work}/checkpoint")
    assert runner.monitor_queries(query) == {"published": 2, "rejected": 1}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_published_messages_preserve_values_and_json_types(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_frames_sql = f"SELECT * FROM feed_frames SEMI JOIN ({ingest_sql.RAW_NORMALIZE}) USING (frame_id)"
    expected = []
    for row in run_sql(valid_frames_sql, data_dir).to_pylist():
        data = json.loads(row["payload"])["data"]
        key = data.get("s", "unknown").lower()
        body = json.dumps(
            {f.message_key: data.get(f.feed_key) for f in FIELDS}, sort_keys=True
        )
        expected.append((row["frame_id"], f"crypto_trades_{key}", key, body))

    published = ingest.ingest_feed_to_topics(spark, data_dir).collect()
    actual = [
        (*row[:3], json.dumps(json.loads(row.message), sort_keys=True))
        for row in published
    ]
    assert sorted(actual) == sorted(expected)


def test_typed_messages_round_trip_through_json(spark, odd_dir):
    originals = odd_tables.trade_messages()
    published = ingest.trade_json(spark, odd_dir).orderBy("message_id").collect()
    for original, row in zip(originals, published, strict=True):
        key = "unknown" if original["symbol"] is None else original["symbol"].lower()
        assert row[:3] == (original["message_id"], f"crypto_trades_{key}", key)
        expected_items = [
            (field.message_key, original[field.column]) for field in FIELDS
        ]
        assert list(json.loads(row.message).items()) == expected_items


def test_ingest_resumes_after_failure_and_preserves_per_key_order(
    spark, work, crash_in_commit
):
    frames = [
        make_frame(9999 - n, envelope(s="AB"[n % 7 == 0]) if n % 100 else "pong", ms=n)
        for n in range(4000)
    ]
    topics = TopicFolders(spark, f"{work}/topics")

    def run_ingest():
        stream = stream_table(spark, work, "feed_frames")
        paths = (f"{work}/rejects", f"{work}/checkpoint")
        return runner.monitor_queries(
            start_ingest(stream, topics, *paths, topic_prefix="t_")
        )

    add_rows(work, "feed_frames", frames[:500])
    assert run_ingest() == {"published": 495, "rejected": 5}
    add_rows(work, "feed_frames", frames[:499:-1])
    crash_in_commit(topics.location, "topic=t_a/*/part-*")
    with pytest.raises(StreamingQueryException, match="crash"):
        run_ingest()
    run_ingest()

    actual = defaultdict(list)
    expected = defaultdict(list)
    for path, content in sorted(read_data_files(topics.location).items()):
        lines = gzip.decompress(content).decode().splitlines()
        actual[path.split("/")[0]] += [
            tuple(map(int, line.split("\t")[1:5:3])) for line in lines
        ]
    for n in range(4000):
        expected[f"topic=t_{'ab'[n % 7 == 0]}" if n % 100 else "rejected"].append(
            9999 - n
        )
    rejected_ids = values(frame_quarantine(spark, f"{work}/rejects").read(), "frame_id")
    assert rejected_ids == sorted(expected.pop("rejected"))
    assert actual == {topic: list(enumerate(ids)) for topic, ids in expected.items()}


def test_ingest_continues_after_rejected_sends_and_transient_failures(
    spark, work, fail_once
):
    add_frames(work, [envelope(s=" padded"), envelope(), "pong"])
    topics = TopicFolders(spark, f"{work}/topics", strict_names=True)
    fail_once(TopicFolders, "publish", times=SEND_RETRIES)
    frames = stream_table(spark, work, "feed_frames")
    runner.monitor_queries(
        start_ingest(frames, topics, f"{work}/rejects", f"{work}/checkpoint")
    )
    assert values(topics.read(), "topic") == ["crypto_trades_btcusdt"]
    failed_send, malformed_frame = (
        ingest_quarantine(spark, f"{work}/rejects").read().orderBy("frame_id").collect()
    )
    assert (failed_send.outcome, failed_send.reason) == ("send_failed", "illegal_topic")
    assert malformed_frame.outcome == "bad_json"
    assert json.loads(failed_send.payload)["symbol"] == " padded"


def test_archive_replay_reads_each_file_once_and_quarantines_malformed_records(
    spark, work
):
    paths = [
        f"{work}/{name}" for name in ("archive", "messages", "rejects", "checkpoint")
    ]
    for batch_id in (1, 2):
        payloads = [
            payload(trade_id=batch_id).replace(", ", ",\n"),
            f"junk {batch_id}",
            None,
        ]
        add_rows(
            f"{work}/{batch_id}",
            "topic_records",
            [record(*pair) for pair in enumerate(payloads)],
        )
        write_archive(
            read_table(spark, f"{work}/{batch_id}", "topic_records"), paths[0]
        )
        runner.monitor_queries(decoding.start_archive_replay(spark, *paths))
    assert values(
        decoding.replayed_messages_table(spark, paths[1]).read(), "trade_id"
    ) == [1, 2]
    quarantined_df = decoding.archive_quarantine(spark, paths[2]).read()
    assert values(quarantined_df, "payload") == ["junk 1", "junk 2"]


def test_trade_with_string_timestamp_lands_but_is_not_scored(spark, work):
    trade_times = [
        MIDNIGHT_MS,
        str(MIDNIGHT_MS),
        MIDNIGHT_MS + 0.0,
        MIDNIGHT_MS + 5000,
        None,
    ]
    add_frames(
        work,
        [envelope(T=trade_time) for trade_time in trade_times] + [envelope(s=ABSENT)],
    )
    assert sorted(ingest.feed_to_stores_end_to_end(spark, work).collect()) == [
        ("crypto_trades_btcusdt", 5, 4, 1),
        ("crypto_trades_unknown", 1, 0, 0),
    ]
