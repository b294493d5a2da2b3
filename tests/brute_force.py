"""Brute-force reference implementations for verifying the library's results."""

import json
import math
import re
import statistics
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from tickweir.functions.clock import MAX_EPOCH_MS
from tickweir.operators.messages import FIELDS


def parse_finite_float(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.A
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def decode(payload: str) -> list:
    """Return whether the payload is a JSON object, followed by its ten typed fields."""
    try:
        body = json.loads(payload)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return [False, *[None] * len(FIELDS)]

    def null_if_invalid(value, sql_type: str):
        python_type = {"string": str, "bigint": int, "boolean": bool}[sql_type]
        is_valid = type(value) is python_type and (
            python_type is not int or -(2**63) <= value < 2**63
        )
        return value if is_valid else None

    return [
        True,
        *[
            null_if_invalid(body.get(field.message_key), field.sql_type)
            for field in FIELDS
        ],
    ]


def is_scorable(message: dict) -> bool:
    trade_time = message["trade_time"]
    return (
        message["symbol"] is not None
        and trade_time is not None
        and 0 <= trade_time <= MAX_EPOCH_MS
    )


def second(message: dict) -> int:
    return message["trade_time"] // 1000


def indicators(
    messages: Iterable[dict], frames: tuple[int, int] = (101, 51)
) -> dict[int, tuple]:
    """Return the risk score and threshold of each scorable message, keyed by message id."""
    prices = defaultdict(list)
    abs_z_scores = defaultdict(list)
    result = {}
    scorable_messages = filter(is_scorable, messages)
    for message in sorted(
        scorable_messages, key=lambda m: (m["trade_time"], m["message_id"])
    ):
        symbol, price = message["symbol"], parse_finite_float(message["price"])
        prices[symbol].append(price)
        price_window = [p for p in prices[symbol][-frames[0] :] if p is not None]
        abs_z_score = None
        if price is not None and len(set(price_window)) > 1:
            abs_z_score = abs(
                statistics.mean(price - p for p in price_window)
            ) / statistics.stdev(price_window)
        abs_z_scores[symbol].append(abs_z_score)
        z_score_window = [
            z for z in abs_z_scores[symbol][-frames[1] :] if z is not None
        ]
        threshold = 3 * statistics.fmean(z_score_window) if z_score_window else None
        result[message["message_id"]] = (abs_z_score and 20 * abs_z_score, threshold)
    return result


def assert_indicators(df, expected: dict[int, tuple], key: str = "message_id") -> None:
    """Assert that ``df`` has exactly one row per ``expected`` key, with matching indicators."""
    rows = df.select(key, "risk_score", "dynamic_threshold").collect()
    assert sorted(row[key] for row in rows) == sorted(expected)
    actual_values = np.array([row[1:] for row in rows], float)
    expected_values = np.array([expected[row[key]] for row in rows], float)
    np.testing.assert_allclose(actual_values, expected_values, rtol=1e-9, atol=1e-9)
