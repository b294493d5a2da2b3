"""Expressions and aggregates over the columns of the landed ``trades`` table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.defaults import WHALE_THRESHOLD
from tickweir.functions.columns import ColumnOrName, as_column

# Values of is_buyer_maker that the dashboard displays as buying and selling.
BUYING = 1
SELLING = 0


def notional() -> Column:
    """Return the notional value of a trade in dollars."""
    return F.col("price") * F.col("quantity")


def is_whale(threshold: float = WHALE_THRESHOLD) -> Column:
    """Return whether a trade's notional value is strictly greater than ``threshold``."""
    return notional() > threshold


def side_volume(side: int) -> Column:
    """Sum the quantity traded on one side; null if that side has no trades."""
    return F.sum(F.when(F.col("is_buyer_maker") == side, F.col("quantity")))


def volatility() -> Column:
    """Aggregate prices into their sample standard deviation; null for fewer than two prices.

    A constant price yields exactly 0, which merging partial aggregates alone does not guarantee.
    """
    is_constant = F.min("price") == F.max("price")
    return F.when(
        F.count("price") > 1, F.when(is_constant, 0.0).otherwise(F.stddev_samp("price"))
    )


def time_ordered_struct(value: ColumnOrName, time_col: str = "traded_at") -> Column:
    """Wrap a trade's ``value`` in a struct that sorts by time; null if ``value`` is null.

    ``max(time_ordered_struct(x))["value"]`` is the latest non-null x, with ties broken by trade
    ID, then by x.
    """
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.struct(time_col, "trade_id", value.alias("value"))
    )
