"""Birth-date parsing and age bands."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: (label, exclusive upper age bound); the last band is open-ended.
AGE_GROUP_LABELS = ("under 18", "18-34", "35-49", "50-64", "65+")
_AGE_BOUNDS = (18, 35, 50, 65)
DAYS_PER_YEAR = 365.25


def parse_us_date(c: Column | str, fmt: str = "MM/dd/yyyy") -> Column:
    """Parse a birth date written as MM/dd/yyyy; any other form or NULL gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    if fmt == "MM/dd/yyyy":
        return F.when(col.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(col, fmt))
    return F.try_to_date(col, fmt)


def as_of_literal(as_of: _dt.date | str | None) -> Column:
    """The reference date as a literal; defaults to today's UTC date, fixed once per query."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def age_years(dob: Column, as_of: Column) -> Column:
    """Whole years between two dates with 365.25-day years (bigint)."""
    return F.floor(F.datediff(as_of, dob) / F.lit(DAYS_PER_YEAR))


def age_group(age: Column, unknown_label: str | None = None) -> Column:
    """Age band of an age; a NULL age falls in the last band unless ``unknown_label`` is given."""
    expr = None
    for label, bound in zip(AGE_GROUP_LABELS, _AGE_BOUNDS):
        expr = F.when(age < bound, label) if expr is None else expr.when(age < bound, label)
    expr = expr.otherwise(AGE_GROUP_LABELS[-1])
    if unknown_label is not None:
        expr = F.when(age.isNull(), F.lit(unknown_label)).otherwise(expr)
    return expr
