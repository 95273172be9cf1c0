"""Tables in an external relational database, through Spark's JDBC source.

Reads are split into parallel range queries on a numeric key column, so a
large table is fetched by many tasks instead of one connection. Writes
append in batches from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table``; with ``key`` and its bounds, as ``partitions``
    parallel range reads."""
    props = dict(properties or {})
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10000,
    connections: int = 16,
    properties: dict[str, str] | None = None,
) -> None:
    """Append ``df`` to ``table`` (created if absent) in batched inserts,
    from at most ``connections`` concurrent writers (Spark merges
    partitions down to that many), so a large frame does not open one
    connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(connections))
    df.write.jdbc(url, table, mode="append", properties=props)


def key_bounds(df: DataFrame, key: str) -> tuple[int, int] | None:
    """Smallest and largest value of a numeric key column (one aggregate),
    or None when the column holds no value."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()[0]
    if row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def export_source_tables(
    store, url: str, tables, partitions: int = 8, properties: dict[str, str] | None = None
) -> dict[str, int]:
    """Copy source tables from a ``TableStore`` into the database
    and read each back, returning the rows read per table.

    A table with a single whole-number key is read back as ``partitions``
    range reads between its key's bounds (taken from the copy's source);
    other tables are read through one connection.
    """
    from paddock.schemas import TABLES

    spark = store.spark
    counts = {}
    for name in tables:
        if not store.exists(name):
            continue
        table = store.read(name)
        write_jdbc(table, url, name, properties=properties)
        key = TABLES[name].key if name in TABLES else ()
        bounds = None
        if len(key) == 1 and dict(table.dtypes).get(key[0]) in ("int", "bigint"):
            bounds = key_bounds(table, key[0])
        if bounds is None:
            back = read_jdbc(spark, url, name, properties=properties)
        else:
            back = read_jdbc(spark, url, name, key[0], bounds[0], bounds[1], partitions, properties)
        counts[name] = back.count()
    return counts
