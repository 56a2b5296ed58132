"""Column expressions. All use built-in Spark functions and assume a UTC session time zone."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote an identifier, such as a data-derived column name that contains a dot."""
    return f"`{name.replace('`', '``')}`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms; zero if there are none."""
    return reduce(add, terms, F.lit(0))
