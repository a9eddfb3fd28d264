"""Calendar arithmetic on the shop's clock. Nothing here passes through the session's time zone."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, trunc


def month_start(moment: Column | str) -> Column:
    """The first day of the month."""
    return trunc(to_date(moment), "month")


def week_start(moment: Column | str) -> Column:
    """The Monday that starts the week."""
    return trunc(to_date(moment), "week")


def calendar_month_diff(later: Column | str, earlier: Column | str) -> Column:
    """The number of month borders between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def calendar_day_diff(later: Column | str, earlier: Column | str) -> Column:
    """The difference of two calendar dates, whatever the times of day."""
    return datediff(to_date(later), to_date(earlier)).cast("long")


def start_of_day(day: date) -> Column:
    """The first instant of a day. Comparing a bare column with it leaves the filter fit for pushdown."""
    return lit(day).cast("timestamp_ntz")


def is_on_or_after(moment: str, day: date) -> Column:
    """Whether the moment lies on `day` or later."""
    return col(moment) >= start_of_day(day)


def is_on_or_before(moment: str, day: date) -> Column:
    """Whether the moment lies on `day` or earlier."""
    return (
        col(moment).isNotNull()
        if day == date.max
        else col(moment) < start_of_day(day + timedelta(days=1))
    )


@dataclass(frozen=True)
class Period:
    """A run of whole days, both ends included."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"reversed date range: {self.first} is after {self.last}")

    @classmethod
    def ending(cls, last: date, days: int) -> "Period":
        """The `days` days that end on `last`."""
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def following(cls, day: date, days: int) -> "Period":
        """The `days` days that come after `day`."""
        return cls.ending(day + timedelta(days=days), days)

    @classmethod
    def since(cls, first: date) -> "Period":
        """Every day from `first` on."""
        return cls(first, date.max)

    @classmethod
    def month(cls, day: date) -> "Period":
        """The calendar month in which `day` lies."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def year(cls, year: int) -> "Period":
        """A calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1
