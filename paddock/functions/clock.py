"""Clock texts such as qualifying session times (``1:25.747``).

A clock text is minutes, a colon, two-digit seconds below 60, a point and
three-digit milliseconds, with nothing around it. Anything else (``\\N``,
empty text, spaces, other layouts) is missing, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def _part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, CLOCK_PATTERN, group).cast("bigint")


def clock_ms(value: Column | str) -> Column:
    """Milliseconds of a clock text, or null when it is not one."""
    text = F.col(value) if isinstance(value, str) else value
    return F.when(
        text.rlike(CLOCK_PATTERN), _part(text, 1) * 60000 + _part(text, 2) * 1000 + _part(text, 3)
    )
