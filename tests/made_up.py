"""Builders for input rows. All trades, frames and records here are synthetic test data."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickweir.functions.clock import EPOCH
from tickweir.schemas import INPUT_TABLES

# 2024-03-01 00:00:00 UTC. Builders take times as millisecond offsets from this timestamp.
MIDNIGHT_MS = 1_709_251_200_000
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Sentinel value that omits a field from the generated JSON.
ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(ms: float) -> datetime:
    return EPOCH + timedelta(milliseconds=MIDNIGHT_MS) + timedelta(milliseconds=ms)


def add_rows(data_dir: str | Path, table: str, rows: Sequence[dict]) -> None:
    """Append ``rows`` to an input table as a single Parquet file."""
    columns = [column.split() for column in INPUT_TABLES[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_new")
    (table_dir / "_new").rename(
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    )


def envelope(**changes) -> str:
    """Build the JSON payload of a feed frame."""
    data = {
        "e": "trade",
        "E": MIDNIGHT_MS,
        "s": "BTCUSDT",
        "t": 7,
        "p": "100.50",
        "q": "2.00",
    }
    data |= {"b": 11, "a": 12, "T": MIDNIGHT_MS, "m": True}
    frame = {"stream": "btcusdt@trade", "data": _drop_absent_fields(data | changes)}
    return json.dumps(frame, separators=(",", ":"))


def payload(**changes) -> str:
    """Build the JSON payload of a topic record."""
    body = {
        "event_type": "trade",
        "timestamp": MIDNIGHT_MS,
        "symbol": "BTCUSDT",
        "trade_id": 7,
    }
    body |= {"price": "100.50", "quantity": "2.00", "buyer_id": 11, "seller_id": 12}
    body |= {"trade_time": MIDNIGHT_MS, "is_buyer_maker": True}
    return json.dumps(_drop_absent_fields(body | changes))


def make_frame(frame_id: int, text: str, ms: float = 0, connection_id: int = 1) -> dict:
    row = {"frame_id": frame_id, "connection_id": connection_id}
    return row | {"received_at": timestamp_at(ms), "payload": text}


def record(
    offset: int, text: str | None, key: str = "btcusdt", ms: float = 0, **changes
) -> dict:
    row = {"topic": f"crypto_trades_{key}", "partition_id": 0, "record_offset": offset}
    return (
        row
        | {"appended_at": timestamp_at(ms), "record_key": key, "payload": text}
        | changes
    )


def message(message_id: int, ms: int, price: str | None = "100.5", **changes) -> dict:
    """Build a typed message for a trade at ``ms``. By default, messages arrive in ID order."""
    row = {
        "message_id": message_id,
        "arrived_at": timestamp_at(message_id),
        "event_type": "trade",
    }
    row |= {
        "event_ts_ms": MIDNIGHT_MS + ms,
        "symbol": "BTCUSDT",
        "trade_id": message_id,
    }
    row |= {"price": price, "quantity": "2", "buyer_id": 11, "seller_id": 12}
    return row | {"trade_time": MIDNIGHT_MS + ms, "is_buyer_maker": True} | changes


def trade(
    trade_id: int | None, ms: float, price: float | None = 100.5, **changes
) -> dict:
    row = {"symbol": "BTCUSDT", "price": price, "quantity": 2.0, "is_buyer_maker": 1}
    return row | {"traded_at": timestamp_at(ms), "trade_id": trade_id} | changes


def make_commit(
    commit_id: int, key: str, next_offset: int | None, ms: float = 0, **changes
) -> dict:
    row = {
        "commit_id": commit_id,
        "group_name": "landing",
        "topic": f"crypto_trades_{key}",
    }
    return (
        row
        | {
            "partition_id": 0,
            "next_offset": next_offset,
            "committed_at": timestamp_at(ms),
        }
        | changes
    )


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}
