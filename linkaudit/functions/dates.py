"""Date helpers: parsing, weekend test and file stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def normalize_date(c, fmt: str | None = None) -> Column:
    """The calendar date of a date, timestamp or date text; NULL if unparsable."""
    c = _col(c)
    if fmt is None:
        return F.to_date(c)
    return F.try_to_date(c, fmt)


def date_from_parts(year, month, day) -> Column:
    """A date from year, month and day numbers; NULL for an impossible date."""
    return F.try_to_date(
        F.format_string("%04d-%02d-%02d", _col(year), _col(month), _col(day)),
        "yyyy-MM-dd",
    )


def is_weekend(d) -> Column:
    """Saturday or Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(_col(d)).isin(1, 7)


def date_labels(d) -> list[Column]:
    """``yyyyMMdd`` stamp, ``yyyy/MM/dd`` text and English day name."""
    d = _col(d)
    return [
        F.date_format(d, "yyyyMMdd").alias("stamp"),
        F.date_format(d, "yyyy/MM/dd").alias("date_text"),
        F.date_format(d, "EEEE").alias("day_name"),
    ]
