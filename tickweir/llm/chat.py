"""Convert a chat service's event log into formatted training text with a loss mask.

``replay_events`` reduces the log to final messages, ``render`` formats them, and ``parse_turns``
and ``extract_loss_text`` recover them from formatted text. Only built-in Spark functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName, as_column, bind, is_true
from tickweir.llm.staging import materialize
from tickweir.llm.texts import text_or_empty
from tickweir.operators.joins import broadcast_if_small
from tickweir.operators.slicing import Slices

EVENT_KINDS = ("message", "delta", "edit", "regenerate")
EVENTS_PER_TASK = 200_000

_EVENT_COLUMNS = ("conv_id", "seq", "message_id", "kind", "role", "text")
_MESSAGE_ORDER = ("opened", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``start``, role, ``separator``, text, ``end``.

    These markers and the ``reserved`` strings are control strings. Any occurrence in a role or
    text is escaped with a backslash after its first character. An occurrence that already has
    backslashes there gets one more, so escaping is reversible. All other text is unchanged.
    """

    start: str = "<s>"
    separator: str = "<|sep|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls()
        forbidden = {control[:1] for control in controls} | {"\\"}
        if any(len(c) < 2 or c[0] == "\\" or forbidden & set(c[1:]) for c in controls):
            raise ValueError(
                "control strings need two or more characters, no backslash, "
                "and a first character that occurs nowhere else in any of them"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return F.regexp_replace(text, self._control_opening(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the control strings escaped by ``escape``."""
        return F.regexp_replace(text, rf"({self._control_opening()})\\", "$1")

    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def _control_opening(self) -> str:
        """Return a regex matching the first character of a control string, escaped or not."""
        parts = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self._controls()
        ]
        first_chars = "".join(dict.fromkeys(first_char for first_char, _ in parts))
        suffixes = "|".join(
            rf"(?<={first_char})\\*+{suffix}" for first_char, suffix in parts
        )
        # Put the character class first so that ordinary text is skipped with a single check.
        return f"[{first_chars}](?={suffixes})"


def replay_events(
    events: DataFrame, events_per_task: int = EVENTS_PER_TASK
) -> DataFrame:
    """Replay an event log into final messages (conv_id, turn, role, text); ``turn`` is zero-based.

    ``events`` has conv_id, seq (any sortable type), message_id, kind, role and text:

    - ``message`` creates a message with its initial text, and ``delta`` appends to it;
    - ``edit`` replaces its text;
    - ``regenerate`` replaces its text and discards all later messages created up to that point.

    Messages are ordered by their first event and take the first non-null role. Repeated events are
    treated as redeliveries and deduplicated. A null ``seq`` sorts first; on ties, replacements
    precede appends, then texts sort ascending. Null text is treated as empty, and a null ID is a
    valid key. Events with an unknown or null kind are ignored, as are extra columns.

    Conversations over ``events_per_task`` events are split across tasks, with identical results.
    """
    events = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(*_EVENT_COLUMNS)
    event_counts = events.groupBy(F.col("conv_id").alias("long_id")).count()
    skewed_ids = materialize(
        event_counts.filter(F.col("count") > events_per_task), "long-conversations"
    )
    if skewed_ids.isEmpty():
        return _assign_turns(_aggregate_messages(events))
    skewed_ids, join_condition = broadcast_if_small(skewed_ids), F.equal_null(
        "conv_id", "long_id"
    )
    regular, skewed = (
        _aggregate_messages(events.join(skewed_ids, join_condition, how))
        for how in ("anti", "semi")
    )
    return _assign_turns(regular).union(
        _assign_turns_in_slices(skewed, events_per_task)
    )


def render(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format ``messages`` (conv_id, turn, role, text) as conv_id, part, formatted, loss_spans.

    A loss span covers the escaped text of one turn of the trained role: ``start`` and ``length``
    in code points, and ``byte_start`` and ``byte_length`` in UTF-8 bytes. Offsets are zero-based.

    By default, each conversation is one row, part 0. If conversations may be too large for a row,
    ``turns_per_row`` splits them into parts built by separate tasks. Null roles and texts are
    treated as empty. Every input row is a turn, including duplicates; null turns sort last, and
    ties are broken by role and text. Extra columns are ignored, and empty input yields no rows.
    """
    part = (
        F.floor(F.col("turn") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("long")
    )
    role, text = (template.escape(text_or_empty(name)) for name in ("role", "text"))
    turns = messages.select(
        "conv_id",
        part.alias("part"),
        "turn",
        F.concat(F.lit(template.start), role, F.lit(template.separator)).alias("head"),
        text.alias("body"),
        F.lit(template.end).alias("tail"),
        (F.col("role") == template.trained_role).alias("is_trained"),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "head", "body"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_span_fields(length_fn, prefix: str) -> list[Column]:
        head_len, body_len, tail_len = (
            length_fn(name).cast("long") for name in ("head", "body", "tail")
        )
        start = (
            F.sum(head_len + body_len + tail_len).over(cumulative_window)
            - body_len
            - tail_len
        )
        return [start.alias(f"{prefix}start"), body_len.alias(f"{prefix}length")]

    span = F.struct(
        *build_span_fields(F.length, ""), *build_span_fields(F.octet_length, "byte_")
    )
    rendered_turn = F.struct(
        F.row_number().over(turn_window), F.concat("head", "body", "tail").alias("text")
    )
    return (
        turns.withColumns(
            {"piece": rendered_turn, "span": F.when(F.col("is_trained"), span)}
        )
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(F.sort_array(F.collect_list("piece"))["text"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(
    formatted: ColumnOrName, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        head = F.substring_index(turn, template.separator, 1)
        role = F.substr(head, F.lit(len(template.start) + 1))
        text = F.substring_index(turn, template.separator, -1)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    turns = F.array_remove(F.split(formatted, re.escape(template.end)), "")
    return F.transform(turns, parse_turn)


def extract_loss_text(
    formatted: ColumnOrName,
    loss_spans: ColumnOrName,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            escaped = F.substr(encoded, span["byte_start"] + 1, span["byte_length"])
            return template.unescape(escaped.cast("string"))

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # Use byte offsets: slicing by code point would rescan the conversation for every turn.
    return bind(as_column(formatted).cast("binary"), concat_spans)


def _aggregate_messages(events: DataFrame) -> DataFrame:
    """Return each message's role, final text, and when it was ``opened`` and last ``regenerated``."""
    kind = F.col("kind")
    update = F.struct(
        "seq", (kind == "delta").alias("appends"), text_or_empty("text").alias("text")
    )
    role_by_seq = F.when(F.col("role").isNotNull(), F.struct("seq", "role"))
    # Including message_id in the grouping key distributes even a heavily skewed conversation.
    messages = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("opened"),
        F.max(F.when(kind == "regenerate", F.col("seq"))).alias("regenerated"),
        F.min(role_by_seq)["role"].alias("role"),
        F.max(F.when(kind != "delta", update)).alias("last_reset"),
        F.sort_array(F.collect_set(update)).alias("steps"),
    )
    active_updates = F.filter(
        "steps", lambda step: ~is_true(step < F.col("last_reset"))
    )
    with_text = messages.withColumn("text", F.array_join(active_updates["text"], ""))
    return with_text.drop("steps", "last_reset")


def _assign_turns(messages: DataFrame) -> DataFrame:
    """Drop superseded messages and assign turn numbers, using one task per conversation."""
    message_window = Window.partitionBy("conv_id").orderBy(*_MESSAGE_ORDER)
    branched_at = F.max("regenerated").over(
        message_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    active_messages = _drop_superseded_messages(
        messages.withColumn("branched_at", branched_at)
    )
    turn = (F.row_number().over(message_window) - 1).cast("long")
    return active_messages.select("conv_id", turn.alias("turn"), "role", "text")


def _assign_turns_in_slices(messages: DataFrame, rows_per_slice: int) -> DataFrame:
    """Assign turns per slice, carrying over earlier slices' latest regeneration and row count."""
    messages = materialize(messages, "messages")
    slices = Slices(messages, ["conv_id"], _MESSAGE_ORDER, max_rows=rows_per_slice)
    with_branched_at = slices.with_max_before(messages, "regenerated", "branched_at")
    active_messages = materialize(
        _drop_superseded_messages(with_branched_at), "standing-messages"
    )
    numbered = slices.with_sum_before(active_messages, F.lit(1), "turn")
    return numbered.select("conv_id", "turn", "role", "text")


def _drop_superseded_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(~is_true(F.col("opened") < F.col("branched_at")))
