"""The numeric and date rules written as portable SQL text.

The reference SQL that tests run in DuckDB beside each Spark query uses these
fragments, so both sides state the same rule independently of Spark's own
functions.
"""

from __future__ import annotations

_WHOLE = r"'^([+-]?[0-9]+)(\.0+)?$'"
_DECIMAL = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
_INTEGER = r"'^[+-]?[0-9]+$'"
_ISO_DATE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"


def sql_whole(column: str, type_name: str = "INTEGER") -> str:
    """Whole number by the numeric rule (``3.0`` -> 3, ``3.5`` -> NULL)."""
    text = f"trim({column})"
    return (
        f"(CASE WHEN regexp_matches({text}, {_WHOLE}) "
        f"THEN TRY_CAST(regexp_extract({text}, {_WHOLE}, 1) AS {type_name}) END)"
    )


def sql_double(column: str) -> str:
    """Double by the numeric rule (decimal numeral only)."""
    text = f"trim({column})"
    return f"(CASE WHEN regexp_matches({text}, {_DECIMAL}) THEN TRY_CAST({text} AS DOUBLE) END)"


def sql_lenient_int(column: str) -> str:
    """Integer by the warehouse cast: sign and digits only."""
    text = f"trim({column})"
    return f"(CASE WHEN regexp_matches({text}, {_INTEGER}) THEN TRY_CAST({text} AS INTEGER) END)"


def sql_date(column: str) -> str:
    """Date by the date rule (``yyyy-MM-dd`` and a real calendar day)."""
    text = f"trim({column})"
    return f"(CASE WHEN regexp_matches({text}, {_ISO_DATE}) THEN TRY_CAST({text} AS DATE) END)"


def sql_is_win(column: str = "position") -> str:
    return f"coalesce({sql_whole(column)} = 1, false)"


_CLOCK = r"'^([0-9]+):([0-5][0-9])\.([0-9]{3})$'"


def sql_clock_ms(column: str) -> str:
    """Milliseconds of a clock text (``1:25.747``), NULL for anything else."""
    parts = " + ".join(
        f"CAST(regexp_extract({column}, {_CLOCK}, {i}) AS BIGINT) * {scale}"
        for i, scale in ((1, 60000), (2, 1000), (3, 1))
    )
    return f"(CASE WHEN regexp_matches({column}, {_CLOCK}) THEN {parts} END)"
