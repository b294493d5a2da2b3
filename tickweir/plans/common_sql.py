"""DuckDB SQL expressions shared across queries."""

VALID_EPOCH_MS_RANGE = "BETWEEN 0 AND 9223372036854"


def finite_decimal(string_expr: str) -> str:
    """Return SQL that parses a decimal string as a DOUBLE, or NULL if invalid or non-finite."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({string_expr}) AS DOUBLE)"
    is_decimal = f"regexp_full_match({string_expr}, '{pattern}')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def bucket(width: str, timestamp_expr: str = "traded_at") -> str:
    """Return SQL for the start of the UTC time bucket containing ``timestamp_expr``."""
    return f"time_bucket(INTERVAL '{width}', {utc(timestamp_expr)})"


def utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def json_string(json_expr: str, key: str) -> str:
    """Return SQL that extracts a JSON field if it is a string, otherwise NULL."""
    path = f"'$.{key}'"
    return f"CASE WHEN json_type({json_expr}, {path}) = 'VARCHAR' THEN {json_expr} ->> {path} END"


def json_integer(json_expr: str, key: str) -> str:
    """Return SQL that extracts a JSON field if it is an unquoted 64-bit integer, otherwise NULL."""
    return (
        f"CASE WHEN json_type({json_expr}, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast({json_expr} ->> '$.{key}' AS BIGINT) END"
    )


def typed_message(json_expr: str, keys: str) -> str:
    """Return SQL that selects the ten typed message columns from space-separated JSON ``keys``."""
    (
        event_type,
        event_ts,
        symbol,
        trade_id,
        price,
        quantity,
        buyer_id,
        seller_id,
        trade_time,
        is_buyer_maker,
    ) = keys.split()
    return f"""
    {json_string(json_expr, event_type)} AS event_type,
    {json_integer(json_expr, event_ts)} AS event_ts_ms,
    {json_string(json_expr, symbol)} AS symbol,
    {json_integer(json_expr, trade_id)} AS trade_id,
    {json_string(json_expr, price)} AS price,
    {json_string(json_expr, quantity)} AS quantity,
    {json_integer(json_expr, buyer_id)} AS buyer_id,
    {json_integer(json_expr, seller_id)} AS seller_id,
    {json_integer(json_expr, trade_time)} AS trade_time,
    CASE WHEN json_type({json_expr}, '$.{is_buyer_maker}') = 'BOOLEAN'
        THEN ({json_expr} ->> '$.{is_buyer_maker}') = 'true' END AS is_buyer_maker"""


VOLATILITY = (
    "CASE WHEN count(price) < 2 THEN NULL WHEN min(price) = max(price) THEN 0 "
    "ELSE stddev_samp(price) END"
)

NEWEST_FIRST = "traded_at DESC, trade_id DESC NULLS LAST, price DESC NULLS LAST"

PARSED_RECORDS_CTE = """
parsed_records AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
    FROM topic_records
)"""
