"""Business rules that a deployment may want to change, kept in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Country recoding applied to the ERP location feed. NULL becomes NULL_COUNTRY.
COUNTRY_RECODES = {"US": "China", "DE": "Vietnam", "USA": "United States"}
NULL_COUNTRY = "China"

# Gender recoding applied to the CRM customer feed. NULL becomes NULL_GENDER.
GENDER_RECODES = {"M": "Male", "F": "Female"}
NULL_GENDER = "LBGT"

# Marital status recoding applied to the CRM customer feed; NULL stays NULL.
MARITAL_RECODES = {"M": "Married", "S": "Single"}

# Age bands used by the segmentation reports: (label, lowest age, highest age).
# Ages below the first band fall in "Under 18"; anything else, NULL included, in "Over 51".
AGE_BANDS = (("18-25", 18, 25), ("26-40", 26, 40), ("41-50", 41, 50))
UNDER_AGE_LABEL = "Under 18"
OVER_AGE_LABEL = "Over 51"

# Lineage tag written into every dimension row.
DATA_SOURCE_TAG = "CRM+ERP"


@dataclass(frozen=True)
class WarehouseConfig:
    """Options of one warehouse run.

    as_of            date that ages are measured against (fixed so reruns agree)
    calendar_start   first day of the date dimension
    calendar_end     last day of the date dimension
    order_lag_days   the fact's order date is the product start date plus this
    customer_key_prefix  only customers whose key starts with it are kept
    """

    as_of: dt.date = dt.date(2025, 1, 1)
    calendar_start: dt.date = dt.date(2017, 1, 1)
    calendar_end: dt.date = dt.date(2024, 12, 31)
    order_lag_days: int = 3
    customer_key_prefix: str = "AW000"
    country_recodes: dict = field(default_factory=lambda: dict(COUNTRY_RECODES))
    null_country: str = NULL_COUNTRY
    gender_recodes: dict = field(default_factory=lambda: dict(GENDER_RECODES))
    null_gender: str = NULL_GENDER
    marital_recodes: dict = field(default_factory=lambda: dict(MARITAL_RECODES))

    @property
    def calendar_days(self) -> int:
        return (self.calendar_end - self.calendar_start).days + 1


DEFAULT_CONFIG = WarehouseConfig()
