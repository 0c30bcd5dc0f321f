"""Order-independent sums and means of binary floats.

A floating-point sum depends on the order in which partitions are combined, so the same query
could print different last digits on different clusters. Money and measures here have at most
a few decimals, so each value is rounded to an integer number of millionths and those integers
are summed exactly (as DECIMAL(20, 0) terms, which Spark adds as longs while they fit and as big
decimals beyond), then converted back to DOUBLE once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: Column | str) -> Column:
    """The value in millionths, rounded to an integer (null stays null)."""
    return F.floor(_col(c) * float(SCALE) + 0.5).cast("decimal(20,0)")


def micros_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of a DOUBLE column in millionths (partial sums may be re-summed)."""
    return F.sum(micros(c))


def micros_to_double(c: Column | str) -> Column:
    """A sum in millionths back to DOUBLE."""
    return _col(c).cast("double") / float(SCALE)


def exact_sum(c: Column | str) -> Column:
    """Sum of a DOUBLE column, exact to six decimals; null when every value is null."""
    return micros_to_double(micros_sum(c))


def exact_mean(c: Column | str) -> Column:
    """Mean of a DOUBLE column: the exact sum divided by the count of non-null values."""
    return micros_to_double(micros_sum(c)) / F.count(_col(c))
