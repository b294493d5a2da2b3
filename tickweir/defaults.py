"""Settings that producers, consumers and the dashboard must agree on."""

# Topic naming: one topic per lowercase symbol, plus a fallback for trades without a symbol.
TOPIC_PREFIX = "crypto_trades_"
UNKNOWN_KEY = "unknown"
UNKNOWN_SYMBOL = "UNKNOWN"

# Symbols shown on the dashboard, and their topics.
DASHBOARD_SYMBOLS = ("BTCUSDT", "ETHUSDT")
SUBSCRIBED_TOPICS = tuple(TOPIC_PREFIX + symbol.lower() for symbol in DASHBOARD_SYMBOLS)

# Symbols shown in the buy/sell pressure and volume panels.
FLOW_SYMBOLS = ("BTCUSDT",)

# A whale trade has a notional value, in dollars, strictly above this threshold.
WHALE_THRESHOLD = 50_000.0

# The dashboard's default time range and refresh interval.
DEFAULT_RANGE_SECONDS = 30 * 60
REFRESH_INTERVAL = "5 seconds"

# Allowed lateness for out-of-order events, and the risk job's checkpoint interval.
LATENESS_SECONDS = 1
CHECKPOINT_INTERVAL = "10 seconds"

# Jobs that do not depend on input order process a backlog in micro-batches of this size.
BACKLOG_READ_OPTIONS = {"maxBytesPerTrigger": str(256 << 30)}

# Delay before restarting a failed streaming job.
RETRY_DELAY_SECONDS = 5

# Maximum retries for a failed send before its micro-batch fails.
SEND_RETRIES = 5
