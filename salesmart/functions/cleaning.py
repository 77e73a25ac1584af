"""Column-level cleaning rules for the raw feeds.

Every function takes and returns a Column, so the rules stay inside Spark's
generated code and can be combined freely in one projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.config import AGE_BANDS, OVER_AGE_LABEL, UNDER_AGE_LABEL

# A month/day/four-digit-year date, zero padding optional.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A whole number, optionally signed, optionally surrounded by spaces.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def recode(c: Column, mapping: Mapping[str, str], null_value: str | None = None) -> Column:
    """Replace exact matches from ``mapping``; NULL becomes ``null_value``; others stay."""
    out = F.when(c.isNull(), F.lit(null_value))
    for raw, clean in mapping.items():
        out = out.when(c == F.lit(raw), F.lit(clean))
    return out.otherwise(c)


def strip_leading(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (for example the ERP's ``NAS``)."""
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def drop_hyphen_after_capitals(c: Column) -> Column:
    """``AW-00011000`` → ``AW00011000``: drop only the hyphen right after the leading capitals."""
    return F.regexp_replace(c, r"^([A-Z]+)-", "$1")


def parse_mdy(c: Column) -> Column:
    """Parse trimmed month/day/four-digit-year text; anything else gives NULL."""
    t = F.trim(c)
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def parse_compact_date(c: Column) -> Column:
    """Date of exactly eight digits yyyymmdd, from year 1 on; anything else gives NULL."""
    return F.when(c.rlike("^[0-9]{8}\\z") & ~c.startswith("0000"), F.try_to_date(c, "yyyyMMdd"))


def to_int(c: Column) -> Column:
    """Integer value of whole-number text fitting 32 bits, else NULL ('2.0', 'n/a', overflow)."""
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("int"))


def age_in_years(birthday: Column, as_of: dt.date) -> Column:
    """Whole 365-day years from ``birthday`` to ``as_of`` (negative for later births)."""
    return F.floor(F.datediff(F.lit(as_of), birthday) / 365).cast("int")


def age_band(age: Column) -> Column:
    """Age band label; NULL age and ages from 51 fall in the last band."""
    out = F.when(age < AGE_BANDS[0][1], F.lit(UNDER_AGE_LABEL))
    for label, low, high in AGE_BANDS:
        out = out.when(age.between(low, high), F.lit(label))
    return out.otherwise(F.lit(OVER_AGE_LABEL))


def category_id(product_key: Column) -> Column:
    """First five characters of a product key, or '' when the key is shorter."""
    return F.when(F.length(product_key) >= 5, F.substring(product_key, 1, 5)).otherwise(F.lit(""))


def short_product_key(product_key: Column, cat_id: Column) -> Column:
    """Drop a leading ``<cat_id>-`` from the product key; keys without it stay."""
    rest = product_key.substr(F.length(cat_id) + 2, F.lit(1 << 30))
    return F.when(product_key.startswith(F.concat(cat_id, F.lit("-"))), rest).otherwise(product_key)
