"""The date range that a job covers and the default local time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Vienna"


@dataclass(frozen=True)
class Period:
    """A range of whole UTC days from ``first_day`` to ``last_day``, inclusive."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"period starts on {self.first_day}, after its end {self.last_day}"
            )

    def __str__(self) -> str:
        return f"{self.first_day}/{self.last_day}"

    @property
    def start(self) -> datetime:
        """The inclusive start timestamp."""
        return datetime.combine(self.first_day, time(), UTC)

    @property
    def last_hour(self) -> datetime:
        """The start of the last hour, 23:00 UTC on the last day."""
        return datetime.combine(self.last_day, time(23), UTC)

    @property
    def stop(self) -> datetime:
        """The exclusive end timestamp."""
        return self.last_hour + timedelta(hours=1)

    @property
    def n_days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def has_hour(self, column: str = "timestamp") -> Column:
        """Check whether a timestamp is between ``start`` and ``last_hour``, inclusive."""
        return F.col(column).between(self.start, self.last_hour)

    def has_day(self, column: str = "date") -> Column:
        """Check whether a date falls within the period."""
        return F.col(column).between(self.first_day, self.last_day)

    def local_days(self, zone: str) -> "Period":
        """Return the range of local dates in ``zone`` that the period's hours fall on."""
        tz = ZoneInfo(zone)
        return Period(
            self.start.astimezone(tz).date(), self.last_hour.astimezone(tz).date()
        )


DEFAULT_PERIOD = Period(date(2015, 1, 1), date(2019, 12, 31))
