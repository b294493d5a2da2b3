"""Tests for chat event replay and rendering. All conversations are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sorted_tuples, plan_uses_python, with_conflicting_columns
from tickweir.llm import chat

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def run_replay_events(spark, events, events_per_task):
    events_df = with_conflicting_columns(spark.createDataFrame(events, EVENTS_SCHEMA))
    return sorted_tuples(chat.replay_events(events_df, events_per_task).collect())


def run_render(spark, messages, template=chat.ChatTemplate(), **options):
    messages_df = with_conflicting_columns(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    )
    parsed_cols = {
        "turns": chat.parse_turns("formatted", template),
        "loss": chat.extract_loss_text("formatted", "loss_spans", template),
    }
    return (
        chat.render(messages_df, template, **options)
        .withColumns(parsed_cols)
        .orderBy("conv_id", "part")
    )


@pytest.mark.parametrize("events_per_task", [chat.EVENTS_PER_TASK, 20])
def test_replay_matches_sequential_reference(spark, events_per_task):
    rng, events, expected = Random(1), [], []
    for conv_id in range(60):
        messages = {}
        for seq in range(rng.randint(1, 25)):
            kind = rng.choice(chat.EVENT_KINDS) if messages else "message"
            message_id = (
                f"m{99 - seq}" if kind == "message" else rng.choice(list(messages))
            )
            text = f"<{seq}>"
            messages[message_id] = (
                messages[message_id] + text if kind == "delta" else text
            )
            while kind == "regenerate" and next(reversed(messages)) != message_id:
                messages.popitem()
            events.append(
                (
                    conv_id,
                    seq,
                    message_id,
                    kind,
                    message_id if kind == "message" else None,
                    text,
                )
            )
        expected += [
            (conv_id, turn, *message) for turn, message in enumerate(messages.items())
        ]
    events_with_duplicates = events + rng.sample(events, 200)
    rng.shuffle(events_with_duplicates)
    assert run_replay_events(
        spark, events_with_duplicates, events_per_task
    ) == sorted_tuples(expected)


def test_regenerate_applies_across_slices_of_large_conversation(spark):
    events = [
        (1, n, str(n), "message", "user", str(n)) for n in range(6000) if n != 4000
    ]
    events.append((1, 4000, "1000", "regenerate", None, "again"))
    messages_df = chat.replay_events(
        spark.createDataFrame(events, EVENTS_SCHEMA), events_per_task=500
    )
    expected_texts = [*map(str, range(1000)), "again", *map(str, range(4001, 6000))]
    assert sorted(messages_df.select("turn", "text").collect()) == list(
        enumerate(expected_texts)
    )
    assert (
        max(
            count
            for _, count in messages_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 700
    )


@pytest.mark.parametrize("events_per_task", [chat.EVENTS_PER_TASK, 1])
def test_replay_handles_nulls_ties_and_unknown_event_kinds(spark, events_per_task):
    events = [
        (None, 1, None, "delta", None, "b"),
        (None, None, None, "delta", None, "a"),
        (1, 1, "m", "delta", None, "+"),
        (1, 1, "m", "edit", "user", "new"),
        (1, 2, "m", "delta", "other", None),
        (1, 3, "m", "rating", None, "ignored"),
        (2, 1, "m", None, "user", "ignored"),
    ]
    assert run_replay_events(spark, events, events_per_task) == [
        (1, 0, "user", "new+"),
        (None, 0, None, "ab"),
    ]
    assert run_replay_events(spark, [], events_per_task) == []


def test_render_escapes_only_control_strings(spark):
    (row,) = run_render(
        spark, [(1, 0, "user", r"a < b \ [c]"), (1, 1, "assistant", "é</s>")]
    ).collect()
    assert (
        row.formatted == r"<s>user<|sep|>a < b \ [c]</s><s>assistant<|sep|>é<\/s></s>"
    )
    assert row.loss_spans == [(48, 6, 48, 7)]


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("<|im_start|>", "{:}", "$end.", ())],
)
def test_adversarial_texts_round_trip(spark, template):
    rng, messages = Random(2), []
    markers = [template.start, template.separator, template.end]
    fragments = [*markers, *template.reserved, "\\", "\n", "😀", " "]
    fragments += [
        part for marker in markers for part in (marker[0], marker[1:], marker[:-1])
    ]
    for conv_id in range(150):
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["user", "assistant", "assistant", rng.choice(fragments)])
            messages.append(
                (conv_id, turn, role, "".join(rng.choices(fragments, k=turn * 4)))
            )

    for row in run_render(spark, messages, template).collect():
        turns = [message[2:] for message in messages if message[0] == row.conv_id]
        assert row.turns == turns
        assert row.loss == "".join(text for role, text in turns if role == "assistant")
        assert {row.formatted.count(marker) for marker in markers} == {len(turns)}
        for start, length, byte_start, byte_length in row.loss_spans:
            span_bytes = row.formatted.encode()[byte_start : byte_start + byte_length]
            assert row.formatted[start : start + length] == span_bytes.decode()


def test_render_keeps_turns_with_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 400_000
    messages = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    messages += [(1, 1, "assistant", long_text)] * 2 + [
        (1, 2, None, None),
        (None, 0, "user", ""),
    ]
    null_id_row, row = run_render(spark, messages).collect()
    assert (null_id_row.turns, null_id_row.loss) == ([("user", "")], "")
    assert [turn.text for turn in row.turns] == [
        "a",
        "b",
        long_text,
        long_text,
        "",
        "last",
    ]
    assert row.loss == long_text * 2
    assert run_render(spark, []).collect() == []


def test_render_splits_conversation_by_turns_per_row(spark):
    parts_df = run_render(
        spark, [(1, n, "assistant", str(n)) for n in range(7)], turns_per_row=3
    )
    assert [row.loss for row in parts_df.collect()] == ["012", "345", "6"]


def test_template_rejects_markers_that_could_form_across_boundaries():
    with pytest.raises(ValueError, match="control strings"):
        chat.ChatTemplate(start="<<SYS>>")


@pytest.mark.parametrize("events_per_task", [chat.EVENTS_PER_TASK, 1])
def test_physical_plan_has_no_python_operators(spark, events_per_task):
    events_df = spark.sql(
        "SELECT 1 conv_id, 1 seq, 1 message_id, 'message' kind, '' role, '' text"
    )
    assert not plan_uses_python(
        chat.render(chat.replay_events(events_df.union(events_df), events_per_task))
    )
