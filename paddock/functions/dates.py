"""Date parsing rule for the date texts of the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ISO calendar dates are accepted: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_date_strict(value: Column | str) -> Column:
    """The date a text spells as ``yyyy-MM-dd`` (surrounding spaces trimmed).

    Anything else is null: the marker, null, empty text, a bare year,
    ``dd/MM/yyyy``, words, and impossible days such as ``2011-02-30``.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = F.trim(raw.cast("string"))
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def date_key(date: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date column (null stays null)."""
    value = F.col(date) if isinstance(date, str) else date
    return (F.year(value) * 10000 + F.month(value) * 100 + F.dayofmonth(value)).cast("int")
