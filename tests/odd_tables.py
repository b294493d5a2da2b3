"""Small synthetic input tables with edge cases and deliberately corrupted rows.

The data is skewed: half of the rows share one symbol, a third share one timestamp, and one trade
is heavily duplicated. The time range crosses midnight.
"""

from collections.abc import Iterator
from random import Random
from typing import NamedTuple

from tests import made_up
from tests.made_up import ABSENT, HOUR_MS, MIDNIGHT_MS, MINUTE_MS

EDGE_CASE_SYMBOLS = (
    "",
    " BTCUSDT",
    "btcusdt",
    "UNKNOWN",
    "币安USDT",
    "A/B=C%20:*",
    "0042",
    "L" * 300,
)
EDGE_CASE_NUMBERS = (
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1,5",
    "1.5d",
    "0x1p3",
    "1e999",
    " 1.5 ",
    "+1.5",
)
EDGE_CASE_NUMBERS += ("1.5e+03", "0", "-2.5", ".5", "5.", None)
EDGE_CASE_TIMESTAMPS = (-1, 0, MIDNIGHT_MS // 1000, MIDNIGHT_MS * 1000, None)
EDGE_CASE_VALUES = (
    ABSENT,
    None,
    True,
    0,
    7,
    2.5,
    "",
    "7",
    " 12 ",
    "false",
    [],
    [1],
    {},
    {"a": None},
)
EDGE_CASE_PAYLOADS = (
    "",
    "pong",
    "{}",
    "[]",
    "null",
    "12",
    '"stream data"',
    '["stream","data"]',
    '{"p":',
)
EDGE_CASE_PAYLOADS += (
    '{"stream":"x","data":5}',
    '{"result":null,"id":1}',
    "{} {}",
    "x" * 40_000,
)


class _Fill(NamedTuple):
    symbol: str
    trade_id: int
    ms: int
    price: float
    quantity: float
    maker: bool


def feed_frames() -> list[dict]:
    rng, rows = Random(1), []
    for frame_id, fill in enumerate(_generate_fills(rng, 2400)):
        data = {
            "s": fill.symbol,
            "t": fill.trade_id,
            "p": str(fill.price),
            "q": str(fill.quantity),
        }
        data |= {"T": MIDNIGHT_MS + fill.ms, "m": fill.maker}
        payload = _fuzz_payload(rng, made_up.envelope, data, ("p", "q", "T"))
        connection_id = fill.ms // (20 * MINUTE_MS) + rng.choice((0, 0, 100))
        rows.append(made_up.make_frame(frame_id, payload, fill.ms + 40, connection_id))
    return [*rows, made_up.make_frame(-1, "{}", 3 * HOUR_MS, connection_id=-50)]


def topic_records() -> list[dict]:
    rng, rows = Random(2), []
    for index, fill in enumerate(_generate_fills(rng, 2400)):
        body = {
            "symbol": fill.symbol,
            "trade_id": fill.trade_id,
            "price": str(fill.price),
        }
        body |= {"quantity": str(fill.quantity), "trade_time": MIDNIGHT_MS + fill.ms}
        body |= {"is_buyer_maker": fill.maker}
        payload = _fuzz_payload(
            rng, made_up.payload, body, ("price", "quantity", "trade_time")
        )
        row = made_up.record(2 * index, payload, fill.symbol.lower(), fill.ms + 40)
        row["partition_id"] = rng.choice((0, 0, 0, 1))
        faults = {
            "payload": (None, payload.replace(",", ",\r\n")),
            "record_key": (None, "other"),
        }
        rows.append(
            _inject_faults(rng, row, faults | {"topic": ("", "Other", "_hidden")})
        )
    return rows


def offset_commits() -> list[dict]:
    rng = Random(3)
    return [
        made_up.make_commit(
            commit_id,
            rng.choice(("btcusdt", "ethusdt", "pegusdt", "", "0042", "gone")),
            rng.choice((None, -1, 10_000, *rng.sample(range(4800), 6))),
            rng.randrange(4),
            group_name=rng.choice(("landing", "Landing", "risk")),
            partition_id=rng.randrange(3),
        )
        for commit_id in range(200)
    ]


def trade_messages() -> list[dict]:
    rng, rows = Random(4), []
    faults = {
        "price": EDGE_CASE_NUMBERS,
        "quantity": EDGE_CASE_NUMBERS,
        "trade_time": EDGE_CASE_TIMESTAMPS,
    }
    faults |= dict.fromkeys(
        ("symbol", "trade_id", "buyer_id", "is_buyer_maker"), (None,)
    )
    faults |= {"event_type": (None, 'say "hi"\\\n\t ')}
    for message_id, fill in enumerate(_generate_fills(rng, 3600)):
        delay_ms = rng.choice((40,) * 12 + (-5, 1000, 2500, 20 * MINUTE_MS))
        row = made_up.message(
            message_id, fill.ms, str(fill.price), quantity=str(fill.quantity)
        )
        row |= {
            "symbol": fill.symbol,
            "trade_id": fill.trade_id,
            "is_buyer_maker": fill.maker,
        }
        row |= {"buyer_id": fill.trade_id // 9, "seller_id": fill.trade_id // 4}
        rows.append(
            _inject_faults(
                rng,
                row | {"arrived_at": made_up.timestamp_at(fill.ms + delay_ms)},
                faults,
            )
        )
    return rows


def trades() -> list[dict]:
    rng, rows = Random(5), []
    faults = {"price": (None, 0.0, -3.0, 9e6), "quantity": (None, 0.0, -0.5)}
    faults |= {
        "trade_id": (None, -70, 2**61),
        "traded_at": (made_up.timestamp_at(-MIDNIGHT_MS - 1.5),),
    }
    for fill in _generate_fills(rng, 4500):
        row = made_up.trade(
            fill.trade_id, fill.ms + rng.choice((0, 0, 0, 0.001)), fill.price
        )
        row |= {
            "symbol": fill.symbol,
            "quantity": fill.quantity,
            "is_buyer_maker": int(fill.maker),
        }
        rows.append(_inject_faults(rng, row, faults))
    rng.shuffle(rows)
    return rows


def panel_requests() -> list[dict]:
    rng = Random(6)
    timestamps = [row["traded_at"] for row in trades()] + [
        made_up.timestamp_at(9 * HOUR_MS)
    ] * 200
    return [
        {
            "request_id": request_id,
            "symbol": rng.choice(
                ("BTCUSDT",) * 8 + ("ETHUSDT", "NONE", "*", *EDGE_CASE_SYMBOLS)
            ),
            "range_from": rng.choice((None, *rng.sample(timestamps, 3))),
            "range_to": rng.choice(timestamps),
        }
        for request_id in range(900)
    ]


def band_steps() -> list[dict]:
    steps = [
        ("BTCUSDT", "volatility", None, "green"),
        ("BTCUSDT", "volatility", 0.3, "yellow"),
        ("BTCUSDT", "volatility", 0.3, "orange"),
        ("BTCUSDT", "volatility", 5.1, "red"),
        ("BTCUSDT", "price", None, "green"),
        ("BTCUSDT", "price", 80.0, "red"),
        ("ETHUSDT", "volatility", 0.4, "red"),
        ("PEGUSDT", "volatility", 0.0, "green"),
        ("PEGUSDT", "price", 0.1, "yellow"),
        ("", "price", None, "orange"),
        ("GONE", "price", None, "green"),
    ]
    columns = ("step_id", "symbol", "metric", "step_from", "color")
    return [dict(zip(columns, (step_id, *step))) for step_id, step in enumerate(steps)]


def _generate_fills(rng: Random, count: int) -> Iterator[_Fill]:
    symbols = (
        ("BTCUSDT",) * 18 + ("ETHUSDT",) * 6 + ("PEGUSDT",) * 4 + EDGE_CASE_SYMBOLS
    )
    trade_ids = dict.fromkeys(symbols, 0)
    prices = dict.fromkeys(symbols, 100.0)
    ms = -HOUR_MS
    for index in range(count):
        if not count // 3 < index < 2 * count // 3:
            ms += rng.choice((0, 0, 1, 999, 4000, 7000, -ms % 5000))
            ms += rng.choice((0,) * 400 + (3 * MINUTE_MS,))
        in_duplicate_burst = count // 2 < index < count // 2 + count // 10
        if index == 0 or not (in_duplicate_burst or rng.random() < 0.04):
            symbol = rng.choice(symbols)
            trade_ids[symbol] += rng.choice((1,) * 30 + (2, 100))
            prices[symbol] = round(prices[symbol] + rng.gauss(0, 0.2), 2)
            price = 0.1 if symbol == "PEGUSDT" else prices[symbol]
            quantity = rng.choice((0.125, 0.5, 1.0, 3.25, 40.0, 310.0, 500_000.0))
            fill = _Fill(
                symbol, trade_ids[symbol], ms, price, quantity, rng.random() < 0.5
            )
        yield fill


def _fuzz_payload(
    rng: Random, serialize, fields: dict, required: tuple[str, str, str]
) -> str:
    faults = {key: EDGE_CASE_VALUES for key in fields}
    for key, values in zip(
        required, (EDGE_CASE_NUMBERS, EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS)
    ):
        faults[key] += values
    payload = serialize(**_inject_faults(rng, fields, faults))
    return rng.choice(
        (payload,) * 25 + (rng.choice(EDGE_CASE_PAYLOADS), payload[:-9], f"{payload}x")
    )


def _inject_faults(rng: Random, row: dict, faults: dict) -> dict:
    return row | {
        key: rng.choice(values) for key, values in faults.items() if rng.random() < 0.02
    }
