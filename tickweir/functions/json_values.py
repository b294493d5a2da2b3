"""Strict, typed access to JSON documents.

``from_json`` is unsuitable here: it coerces numbers to strings, treats missing keys as null, and
ignores trailing content after the closing brace. Instead, object members are read as *tokens*:
their raw JSON text. A token's syntax identifies its type (``"5"``, ``5``, ``5.0``, ``null``), and
it is SQL null only if its key is missing.

``extract_tokens`` handles any document using Spark's variant type. Nearly all messages share one
layout, though, and those can be split on commas at a fraction of the cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.functions.columns import bind, fill_template, is_true

# Values that are safe to extract by splitting: their strings contain none of " , : \ }
PLAIN_VALUE = (
    r'(?:"[ !#-+\--9;-\[\]-|~-\x{D7FF}]*"|-?(?:[1-9]\d*|0)(?:\.\d+)?|true|false|null)'
)

# More specific patterns for plain values, which are faster to match.
QUOTED_WORD = r'"\w*"'
QUOTED_DIGITS = '"[.-9]*"'
POSITIVE_INTEGER = r"[1-9]\d*"
BOOLEAN = "(?:true|false)"


def parse(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore
    parsed as ``[text,sentinel]``, with its hash as the sentinel. The hash is parsed as the second
    element only if there is no trailing content. See also ``large_json``.
    """
    sentinel = F.xxhash64(text)
    return bind(
        F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
        ),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def has_key(document: Column, key: str) -> Column:
    """Return whether a variant is an object containing ``key``, even if its value is null."""
    return F.try_variant_get(document, f"$.{key}", "variant").isNotNull()


def extract_tokens(document: Column, keys: Sequence[str], path: str = "$") -> Column:
    """Extract tokens for ``keys`` from a variant's object at ``path``; null if not an object."""

    def select_tokens(members: Column) -> Column:
        tokens = F.transform(
            F.lit(list(keys)), lambda key: bind(members[key], _variant_to_token)
        )
        return F.when(members.isNotNull(), tokens)

    return bind(F.try_variant_get(document, path, "map<string,variant>"), select_tokens)


def build_object_pattern(value_patterns: Mapping[str, str]) -> str:
    """Build a regex for an object with exactly these keys and value patterns, compact or spaced."""
    alternatives = [
        f",{space}".join(
            f'"{key}":{space}{value}' for key, value in value_patterns.items()
        )
        for space in ("", " ")
    ]
    return rf"\{{(?:{'|'.join(alternatives)})\}}"


def extract_member_token(member: Column, is_last: bool) -> Column:
    """Extract the token from one comma-separated member of an object with only plain values."""
    token = F.substring_index(member, ":", -1)
    return F.ltrim(F.substring_index(token, "}", 1) if is_last else token)


def is_string(token: Column) -> Column:
    """Return whether a token is a JSON string."""
    return token.startswith('"')


def is_number(token: Column) -> Column:
    """Return whether a token is an unquoted number. No other token sorts between '-' and ':'."""
    return (token >= "-") & (token < ":")


def string(token: Column) -> Column:
    """Decode a JSON string token; null for any other token."""
    unquoted = F.substring(token, 2, F.length(token) - 2)
    unescaped = F.from_json(
        fill_template("[%s]", token), "array<string>", {"maxStringLen": 2**31 - 1}
    )[0]
    return F.when(
        is_string(token), F.when(token.contains("\\"), unescaped).otherwise(unquoted)
    )


def integer(token: Column) -> Column:
    """Parse an unquoted integer that fits in 64 bits; null for any other token."""
    return F.when(is_number(token), token.try_cast("bigint"))


def boolean(token: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean; null for any other token."""
    return F.when(token.isin("true", "false"), token == "true")


def unquote(token: Column) -> Column:
    """Decode a JSON string token, leaving any other token unchanged."""
    return F.coalesce(string(token), token)


def is_truthy(token: Column) -> Column:
    """Return false for missing, null, false, zero or empty tokens. The string "false" is truthy."""
    is_zero = is_number(token) & (token.try_cast("double") == 0)
    return is_true(~token.isin("null", "false", '""', "[]", "{}") & ~is_zero)


def json_object(tokens: Mapping[str, Column]) -> Column:
    """Serialize tokens, in order, as a one-line JSON object. Missing tokens are written as null."""
    parts = []
    for key, token in tokens.items():
        prefix = "," if parts else "{"
        parts += [F.lit(f'{prefix}"{key}":'), F.coalesce(token, F.lit("null"))]
    return F.concat(*parts, F.lit("}"))


def _variant_to_token(value: Column) -> Column:
    """Convert a variant to a token. ``to_json`` alone writes 5.0 as 5, and 1e999 as a string."""
    data_type = F.schema_of_variant(value)
    text = F.to_json(value)
    unquoted_double = F.replace(
        F.btrim(text, F.lit('"')), F.lit("Infinity"), F.lit("1e999")
    )
    is_integer_literal = ~text.contains(".") & text.try_cast("bigint").isNotNull()
    needs_decimal_point = data_type.startswith("DECIMAL") & is_integer_literal
    return (
        F.when(data_type == "DOUBLE", unquoted_double)
        .when(needs_decimal_point, F.concat(text, F.lit(".0")))
        .otherwise(text)
    )
