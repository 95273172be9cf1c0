"""Result rows as named JSON records, one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines at ``path`` (which must not exist). Null
    fields are written as ``null`` rather than left out, so every record
    carries every column name. A frame with a sort order is written by a
    range-partitioned sort, so part files follow that order."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
