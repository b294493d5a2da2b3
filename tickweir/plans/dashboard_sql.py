"""DuckDB SQL equivalents of the queries in ``plans.dashboard``."""

from tickweir.plans.common_sql import NEWEST_FIRST, VOLATILITY, bucket, utc

_MINUTE = bucket("1 minute")
_FIVE_MINUTES = bucket("5 minutes")
_HOUR = bucket("1 hour")
_SYMBOL_FILTER = "symbol IN ('BTCUSDT', 'ETHUSDT')"
_IN_REQUEST_RANGE = (
    "traded_at BETWEEN coalesce(range_from, range_to - INTERVAL 30 MINUTE) AND range_to"
)


def _points_cte(source: str) -> str:
    return f"""
points (series, symbol, point_time, trade_id, point_value) AS (
    SELECT 'price', symbol, {utc("traded_at")}, trade_id, price FROM {source}
    UNION ALL SELECT 'quantity', symbol, {utc("traded_at")}, trade_id, quantity FROM {source}
    UNION ALL SELECT 'whale', symbol, {utc("traded_at")}, trade_id, price * quantity FROM {source}
        WHERE price * quantity > 50000
    UNION ALL SELECT 'volatility', symbol, {_MINUTE}, NULL, {VOLATILITY} FROM {source} GROUP BY 2, 3
    UNION ALL SELECT 'buy_volume', symbol, {_MINUTE}, NULL, sum(quantity) FROM {source}
        WHERE is_buyer_maker = 1 GROUP BY 2, 3
    UNION ALL SELECT 'sell_volume', symbol, {_MINUTE}, NULL, -sum(quantity) FROM {source}
        WHERE is_buyer_maker = 0 GROUP BY 2, 3
    UNION ALL SELECT 'volume_5m', symbol, {_FIVE_MINUTES}, NULL, sum(quantity) FROM {source}
        GROUP BY 2, 3
    UNION ALL SELECT 'volume_1h', symbol, {_HOUR}, NULL, sum(quantity) FROM {source} GROUP BY 2, 3
)"""


def _summary_query(source: str) -> str:
    return f"""
SELECT symbol, series, count(*) AS point_count,
    first(point_value ORDER BY point_time DESC, trade_id DESC NULLS LAST, point_value DESC)
        AS newest_value,
    min(point_value) AS min_value, max(point_value) AS max_value,
    avg(point_value) AS mean_value, sum(point_value) AS sum_value
FROM {source} WHERE point_value IS NOT NULL GROUP BY symbol, series"""


def _band_subquery(metric: str, slack: float = 0) -> str:
    return f"""(
    SELECT color FROM band_steps AS step
    WHERE step.symbol = panel.symbol AND metric = '{metric}' AND panel.{metric} IS NOT NULL
        AND (step_from IS NULL OR step_from <= panel.{metric} * (1 + {slack}))
    ORDER BY step_from DESC NULLS LAST, step_id DESC LIMIT 1
)"""


_DASHBOARD_CTES = f"""
WITH recent AS (
    SELECT * FROM trades
    WHERE traded_at >= (SELECT max(traded_at) FROM trades) - INTERVAL 30 MINUTE
), {_points_cte("recent")}, drawn AS (
    SELECT * FROM points WHERE series IN ('price', 'quantity', 'volatility') AND {_SYMBOL_FILTER}
    UNION ALL SELECT * FROM points WHERE series LIKE '%volume%' AND symbol = 'BTCUSDT'
    UNION ALL SELECT * REPLACE (NULL AS symbol) FROM points WHERE series = 'whale'
    UNION ALL SELECT 'trade_count', NULL, {_MINUTE}, NULL, count(*) FROM recent GROUP BY 3
)"""

LAST_PRICE = f"""
SELECT symbol, traded_at, trade_id, price FROM trades
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {NEWEST_FIRST}) = 1
"""

DASHBOARD_REFRESH = f"""{_DASHBOARD_CTES}
SELECT series, symbol, point_time, point_value FROM drawn
UNION ALL SELECT 'last_price', symbol, {utc("traded_at")}, price FROM ({LAST_PRICE}) WHERE {_SYMBOL_FILTER}
"""

DASHBOARD_LEGENDS = f"""{_DASHBOARD_CTES}, legends AS (
    SELECT *, unnest(CASE
        WHEN series = 'price' THEN ['last', 'min', 'max']
        WHEN series = 'quantity' THEN ['last', 'max']
        WHEN series IN ('buy_volume', 'sell_volume') THEN ['sum', 'last']
        WHEN series = 'trade_count' THEN ['sum']
        WHEN series = 'whale' THEN ['count']
        ELSE ['mean', 'max', 'last'] END) AS reducer
    FROM ({_summary_query("drawn")})
)
SELECT series, symbol, reducer,
    CASE reducer WHEN 'last' THEN newest_value WHEN 'min' THEN min_value WHEN 'max' THEN max_value
        WHEN 'mean' THEN mean_value WHEN 'sum' THEN sum_value ELSE point_count END AS legend_value
FROM legends
"""

SERIES_SUMMARY = f"WITH {_points_cte('trades')} {_summary_query('points')}"

PRICE_SERIES = """
SELECT symbol,
    row_number() OVER (
        PARTITION BY symbol ORDER BY traded_at, trade_id NULLS FIRST, price NULLS FIRST
    ) AS point_no,
    traded_at, trade_id, price
FROM trades
"""

QUANTITY_SERIES = f"""
SELECT
    row_number() OVER (
        ORDER BY traded_at, symbol, trade_id NULLS FIRST, quantity NULLS FIRST
    ) AS point_no,
    CASE symbol WHEN 'BTCUSDT' THEN 'BTC Volume' ELSE 'ETH Volume' END AS series,
    traded_at, trade_id, quantity
FROM trades WHERE {_SYMBOL_FILTER}
"""

WHALES = """
SELECT symbol, traded_at, trade_id, price * quantity AS notional FROM trades WHERE notional > 50000
"""

WHALE_TRADES = f"""
SELECT row_number() OVER (ORDER BY traded_at, trade_id NULLS FIRST, symbol, notional) AS whale_no, *
FROM ({WHALES})
"""

LATEST_20 = """
SELECT
    (row_number() OVER (ORDER BY traded_at DESC, trade_id DESC NULLS LAST, symbol DESC,
        price DESC NULLS LAST, quantity DESC NULLS LAST, is_buyer_maker DESC))::INT AS row_no,
    symbol, price, quantity, is_buyer_maker, traded_at, trade_id
FROM trades QUALIFY row_no <= 20
"""

COUNT_BY_SYMBOL = "SELECT symbol, count(*) AS trade_count FROM trades GROUP BY ALL"

TRADES_PER_MINUTE = f"""
SELECT {_MINUTE} AS bucket_start, count(*) AS trade_count FROM trades GROUP BY ALL
"""

VOLATILITY_1M = f"""
SELECT symbol, {_MINUTE} AS bucket_start, count(price) AS price_count, {VOLATILITY} AS volatility
FROM trades GROUP BY 1, 2
"""

VOLATILITY_1H = f"""
SELECT symbol, {_HOUR} AS bucket_start, count(price) AS price_count, {VOLATILITY} AS volatility
FROM trades GROUP BY 1, 2
"""

PRESSURE_1M = f"""
SELECT symbol, {_MINUTE} AS bucket_start,
    sum(quantity) FILTER (is_buyer_maker = 1) AS buy_volume,
    -sum(quantity) FILTER (is_buyer_maker = 0) AS sell_volume
FROM trades GROUP BY 1, 2
"""

TAKER_PRESSURE_1M = f"""
SELECT symbol, {_MINUTE} AS bucket_start,
    sum(quantity) FILTER (is_buyer_maker = 0) AS buy_volume,
    -sum(quantity) FILTER (is_buyer_maker = 1) AS sell_volume
FROM trades GROUP BY 1, 2
"""

VOLUME_5M = f"""
SELECT symbol, {_FIVE_MINUTES} AS bucket_start, sum(quantity) AS volume FROM trades GROUP BY 1, 2
"""

VOLUME_1H = f"""
SELECT symbol, {_HOUR} AS bucket_start, sum(quantity) AS volume, volume / 12 AS volume_div12
FROM trades GROUP BY 1, 2
"""

VOLUME_ANOMALY = f"""
SELECT symbol, bucket_start, volume AS volume_5m,
    sum(volume) OVER (PARTITION BY symbol, date_trunc('hour', bucket_start)) / 12 AS hourly_mean,
    volume / nullif(hourly_mean, 0) AS ratio
FROM ({VOLUME_5M})
"""

VOLATILITY_BANDS = f"""
SELECT symbol, bucket_start, volatility, {_band_subquery("volatility", slack=1e-9)} AS band
FROM ({VOLATILITY_1M}) AS panel
"""

PRICE_BANDS = f"""
SELECT symbol, traded_at, price, {_band_subquery("price")} AS band FROM ({LAST_PRICE}) AS panel
"""

TRADES_TOTAL_BY_RANGE = f"""
SELECT request_id, count(traded_at) AS trades_total,
    count(*) FILTER (trades.symbol = panel_requests.symbol) AS symbol_trades
FROM panel_requests LEFT JOIN trades ON {_IN_REQUEST_RANGE} GROUP BY request_id
"""

PRICE_LEGEND_BY_RANGE = f"""
SELECT request_id, count(price) AS point_count, first(price ORDER BY {NEWEST_FIRST}) AS last_price,
    min(price) AS min_price, max(price) AS max_price
FROM panel_requests LEFT JOIN (SELECT * FROM trades WHERE price IS NOT NULL) AS priced
    ON priced.symbol = panel_requests.symbol AND {_IN_REQUEST_RANGE}
GROUP BY request_id
"""

PANEL_ROLLUPS = f"""
SELECT symbol, bucket_width, time_bucket(to_minutes(minutes), {utc("traded_at")}) AS bucket_start,
    count(*) AS trade_count, count(*) FILTER (price * quantity > 50000) AS whale_count,
    last(price ORDER BY {NEWEST_FIRST}) FILTER (price IS NOT NULL) AS first_price,
    first(price ORDER BY {NEWEST_FIRST}) FILTER (price IS NOT NULL) AS last_price,
    min(price) AS min_price, max(price) AS max_price, {VOLATILITY} AS volatility,
    sum(quantity) AS volume, sum(quantity) FILTER (is_buyer_maker = 1) AS buy_volume,
    -sum(quantity) FILTER (is_buyer_maker = 0) AS sell_volume
FROM (
    SELECT *, unnest(['1m', '5m', '1h', '1d']) AS bucket_width, unnest([1, 5, 60, 1440]) AS minutes
    FROM trades
) GROUP BY 1, 2, 3
"""
