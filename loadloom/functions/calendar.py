"""Expressions for holiday list parsing, weekday names and day types."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column
from loadloom.functions.times import parse_iso_date

# German weekday names, Monday first.
GERMAN_WEEKDAYS = (
    "Montag",
    "Dienstag",
    "Mittwoch",
    "Donnerstag",
    "Freitag",
    "Samstag",
    "Sonntag",
)

_DOTTED_DATE_PATTERN = r"(\d\d)\.(\d\d)\.(\d{4})"
_SATURDAY = 5


def first_dotted_date(text: ColumnOrName) -> Column:
    """Parse the first ``dd.mm.yyyy`` date in a string; null if it is missing or invalid."""
    date_str = F.regexp_substr(text, F.lit(_DOTTED_DATE_PATTERN))
    return parse_iso_date(F.regexp_replace(date_str, _DOTTED_DATE_PATTERN, "$3-$2-$1"))


def first_parenthesised(text: ColumnOrName) -> Column:
    """Extract the possibly empty text in the first pair of parentheses; null if there is no pair."""
    return F.get(F.regexp_extract_all(text, F.lit(r"^[^(]*+\(([^)]*+)\)")), 0)


def weekday_name(day: ColumnOrName, names: Sequence[str] = GERMAN_WEEKDAYS) -> Column:
    """Look up a date's weekday in ``names``, which lists seven names starting with Monday."""
    return F.get(F.lit(list(names)), F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= _SATURDAY


def day_type(
    weekend: ColumnOrName = "is_weekend", holiday: ColumnOrName = "is_holiday"
) -> Column:
    """Map two flags to ``holiday``, ``weekend`` or ``workday``, in that order of precedence."""
    return (
        F.when(as_column(holiday) == 1, "holiday")
        .when(as_column(weekend) == 1, "weekend")
        .otherwise("workday")
    )
