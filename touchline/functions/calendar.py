"""Season labels and UTC date parts that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def season_ending_in(year: Column) -> Column:
    """Return the label of the season that ends in the summer of `year`: 2018 gives `2017_2018`."""
    return F.concat_ws("_", year - 1, year)


def season_before(year: int) -> str:
    """Return the same label as `season_ending_in`, for a Python integer."""
    return f"{year - 1}_{year}"


def utc_day_start(moment: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    return F.timestamp_seconds(_utc_day_number(moment) * SECONDS_PER_DAY)


def utc_year(moment: Column | str) -> Column:
    """Return the calendar year of a timestamp in UTC."""
    return F.year(F.date_from_unix_date(_utc_day_number(moment).cast("int")))


def _utc_day_number(moment: Column | str) -> Column:
    return F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY)
