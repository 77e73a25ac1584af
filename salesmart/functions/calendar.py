"""Calendar expressions: date keys and the parts of the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer yyyymmdd key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_key(d: Column, start: dt.date, end: dt.date) -> Column:
    """The date's key when it lies in the calendar [start, end], else NULL."""
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)


def calendar_columns(d: Column) -> list[Column]:
    """The columns of the date dimension for the date ``d``, in table order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.dayofweek(d).alias("weekday_number"),
        F.quarter(d).alias("quarter"),
        F.concat_ws("-", F.month(d), F.year(d)).alias("month_year"),
        is_weekend(d).alias("is_weekend"),
    ]
