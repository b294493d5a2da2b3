"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def fill_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute each ``%s`` in ``template``. ``format_string`` would parse it for every row."""
    prefix, *literals = template.split("%s")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [as_column(value).cast("string"), F.lit(literal)]
    return F.concat(*parts)


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``value`` once per row even if later steps filter on it.

    Predicate pushdown inlines a projected expression at every reference in the filter. Spark
    cannot do that through a generator, so ``explode`` acts as an optimization barrier.
    """
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_rank(
    rows: DataFrame, name: str, value: Column, ladder: Column, size: int
) -> DataFrame:
    """Add column ``name`` with the number of elements in ``ladder`` strictly less than ``value``.

    Uses a binary search built from native expressions. ``ladder`` must be a sorted array of at
    most ``size`` elements.
    """
    rank = F.col(name)
    rows = rows.withColumns({name: F.lit(0), "_sought": value})
    for bit in reversed(range(size.bit_length())):
        step = 1 << bit
        is_below_value = F.get(ladder, rank + (step - 1)) < F.col("_sought")
        rows = rows.withColumn(
            name, F.when(is_below_value, rank + step).otherwise(rank)
        )
    return rows.drop("_sought")
