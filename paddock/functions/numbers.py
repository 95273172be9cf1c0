"""Number parsing rules for values the exports write as text.

All rules are plain column expressions (regular expressions plus ``try_cast``),
so they run inside whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.schemas import MARKER

# A decimal numeral: optional sign, digits, optional fraction. No exponent, no
# NaN or Infinity, no type suffix such as "3d".
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer numeral: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Whole-number form of a decimal numeral: the fraction, if any, is all zeros.
_WHOLE_PATTERN = r"^([+-]?[0-9]+)(\.0+)?\z"


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _trimmed(value: Column | str) -> Column:
    return F.trim(_as_column(value).cast("string"))


def number_double(value: Column | str) -> Column:
    """The double a text spells by the numeric rule, else null.

    The rule: after trimming surrounding spaces, an optional sign, digits and an
    optional decimal fraction. The marker, null, empty text, ``NaN`` and any
    other text give null.
    """
    text = _trimmed(value)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def number_whole(value: Column | str, type_name: str = "int") -> Column:
    """The whole number a text spells by the numeric rule, else null.

    ``3.0`` gives 3; ``3.5`` gives null, as does any value outside the range of
    ``type_name`` (``int`` or ``bigint``). Parsing stays on the digits, so
    large values are exact.
    """
    text = _trimmed(value)
    digits = F.regexp_extract(text, _WHOLE_PATTERN, 1)
    return F.when(text.rlike(_WHOLE_PATTERN), digits.try_cast(type_name))


def number_int(value: Column | str) -> Column:
    return number_whole(value, "int")


def number_long(value: Column | str) -> Column:
    return number_whole(value, "bigint")


def is_number_win(position: Column | str) -> Column:
    """True when a result's position text is first place by the numeric rule."""
    return F.coalesce(number_int(position) == F.lit(1), F.lit(False))


def lenient_int(value: Column | str) -> Column:
    """Warehouse cast of an integer text: the marker and anything that is not
    an optional sign and digits (surrounding spaces allowed) become null."""
    text = _trimmed(value)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def lenient_double(value: Column | str) -> Column:
    """Warehouse cast of a decimal text: the marker and any text that is not a
    decimal numeral (surrounding spaces allowed) become null; so does NaN."""
    return number_double(value)


def is_castable_or_missing(value: Column | str, cast: Column) -> Column:
    """True when a text is null, the marker, or casts to a non-null value."""
    raw = _as_column(value)
    return raw.isNull() | (raw == F.lit(MARKER)) | cast.isNotNull()
