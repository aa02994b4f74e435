"""Strict and loose filing-date parsing.

Spark's date parser accepts year 0000 and signed years such as ``+12024``, and
pads nothing by itself, so each parser first checks the text's shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly ten characters, yyyy-MM-dd.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Four-digit year, one- or two-digit month and day, nothing else.
LOOSE_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Date of a ``yyyy-MM-dd`` text naming a real day in years 0001-9999, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(ISO_DATE_SHAPE) & (F.substring(c, 1, 4) != "0000"),
        F.try_to_date(c, "yyyy-MM-dd"),
    )


def parse_loose_date(c) -> Column:
    """Date of a ``yyyy-M-d`` text naming a real day in years 0001-9999, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(LOOSE_DATE_SHAPE) & (F.substring(c, 1, 4) != "0000"),
        F.try_to_date(c, "yyyy-M-d"),
    )


def parse_plain_int(c) -> Column:
    """Integer of a plain decimal text (optional minus sign, digits only), else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))


def epoch_day(c) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.datediff(_col(c), F.lit("1970-01-01").cast("date"))


def utc_epoch_day(ts) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp, whatever the session time zone."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
