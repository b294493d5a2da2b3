"""Fallback parser for the rare JSON documents that exceed Spark's parser limits.

Spark limits numbers to 1,000 digits, keys to 50,000 characters and nesting depth to 1,000. This
parser has no such limits. The Python UDF receives only long documents that Spark failed to parse,
and null for all other rows.
"""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.functions import json_values

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents shorter than this cannot reach any of the parser limits.
_MIN_BYTES = 1000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_PARSE_RESULT_TYPE = pa.struct(
    [("outline", pa.string()), ("tokens", pa.list_(pa.string()))]
)


class _Number(str):
    """A JSON number preserved as its original text."""


def parse_fallback(
    text: Column, keys: Sequence[str], envelope: Sequence[str] = ()
) -> Column:
    """Parse valid JSON rejected by ``json_values.parse`` into a struct; null for other input.

    ``tokens`` holds the tokens for ``keys``, or null if the value is not an object. With an
    ``envelope``, the object must contain every envelope key, and the tokens are read from the
    object nested under the last one.
    ``outline`` is a small JSON document of the same type that contains the same envelope keys.
    """

    @F.arrow_udf("struct<outline: string, tokens: array<string>>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(texts)
        results = [
            _parse_document(doc, keys, envelope)
            for doc in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, _PARSE_RESULT_TYPE).take(encoded.indices)

    needs_fallback = (F.octet_length(text) >= _MIN_BYTES) & json_values.parse(
        text
    ).isNull()
    return parse_batch(F.when(needs_fallback, text))


def _parse_document(
    text: str, keys: Sequence[str], envelope: Sequence[str]
) -> tuple | None:
    try:
        value = _parse_top_level(text)
    except ValueError:
        return None
    if type(value) not in (dict, list, str):
        return "0", None
    present_keys = [key for key in envelope if key in value]
    outline = {dict: dict.fromkeys, list: list, str: " ".join}[type(value)](
        present_keys
    )
    if envelope and isinstance(value, dict):
        text = (
            _member_to_token(value[envelope[-1]], text)
            if present_keys == list(envelope)
            else "null"
        )
        value = _parse_top_level(text)
    if not isinstance(value, dict):
        return json.dumps(outline), None
    return json.dumps(outline), [
        _member_to_token(value[key], text) if key in value else None for key in keys
    ]


def _parse_top_level(text: str):
    """Parse ``text``, replacing each nested array or object with its [start, end] offsets.

    Each nested value is validated separately when it closes, so deep nesting cannot overflow the
    call stack.
    """
    stack, offset = [(0, [])], 0
    for match in re.finditer(_STRING_PATTERN + r"|[\[\]{}]", text):
        if match[0] in ("[", "{"):
            stack[-1][1].append(text[offset : match.start()])
            stack.append((match.start(), []))
            offset = match.start()
        elif match[0] in ("]", "}") and len(stack) > 2:
            start, parts = stack.pop()
            _strict_loads("".join(parts) + text[offset : match.end()])
            stack[-1][1].append(f"[{start},{match.end()}]")
            offset = match.end()
    if len(stack) > 2:
        raise ValueError("an array or object is not closed")
    return _strict_loads(
        "".join(part for _, parts in stack for part in parts) + text[offset:]
    )


def _strict_loads(text: str):
    # int raises on NaN and Infinity, which Python would accept although they are not valid JSON.
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=int)


def _member_to_token(member, text: str) -> str:
    if isinstance(member, list):
        start, end = map(int, member)
        return re.sub(rf"({_STRING_PATTERN})|\s+", r"\1", text[start:end])
    return str(member) if isinstance(member, _Number) else json.dumps(member)
