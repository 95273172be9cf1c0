"""CSV exports: write tables as text with a leading row ordinal, read them
back by column name, and infer column types from the text.

The export format is a header line, then one line per row; every value is
written as text exactly as Spark renders it (no trimming, ``\\N`` kept, null
as an empty field, UTF-8). With an ordinal, the first header field is blank
and the first field of each row is the row's 0-based position in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources import files

# Values may hold line breaks, so each file is read by one task. Exports are therefore
# written in files of this many rows at the most.
ROWS_PER_FILE = 500_000

CSV_WRITE_OPTIONS = {
    "maxRecordsPerFile": str(ROWS_PER_FILE),
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Column a pandas round trip leaves behind when it re-reads an indexed file.
PANDAS_INDEX_COLUMN = "Unnamed: 0"

# Integer and decimal forms for type inference; anything else is text.
INFER_INTEGER = r"^[+-]?[0-9]+\z"
INFER_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def with_row_ordinal(df: DataFrame, name: str = "_ordinal") -> tuple[DataFrame, int]:
    """Add each row's consecutive 0-based position in ``df`` (partition order,
    then order within the partition), without moving rows; also return the
    row count.

    One job counts rows per input partition (only the partition id is
    materialised, so the scan reads no columns). Those counts, one per
    partition, become running offsets, and each row adds its partition's
    offset to its index inside the partition. The offsets table has one row
    per partition, so broadcasting it is bounded by the partition count, not
    the data. ``df`` must be deterministic (a scan plus narrow
    transformations), since it is evaluated for the counts and again for the
    rows.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_pid", F.spark_partition_id())
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offset_table = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    # monotonically_increasing_id is (partition id << 33) + index in partition.
    position = F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    indexed = tagged.withColumn("_mid", F.monotonically_increasing_id())
    numbered = indexed.join(F.broadcast(offset_table), "_pid").select(
        position.alias(name), *[F.col(c) for c in df.columns]
    )
    return numbered, running


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to its text form, names and order kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_export(df: DataFrame, path: str, ordinal: bool = True, compression: str = "none") -> int | None:
    """Write ``df`` as a CSV export folder at ``path`` (which must not exist).
    With ``ordinal``, returns the rows written. ``compression`` is any codec of Spark's
    CSV writer; ``gzip`` saves most of the space, and reading finds out by itself."""
    text = as_text(df)
    rows = None
    if ordinal:
        numbered, rows = with_row_ordinal(text)
        text = numbered.select(F.col("_ordinal").cast("string").alias(""), *[F.col(c) for c in df.columns])
    text.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)
    return rows


def export_exists(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, path)


def read_export(spark: SparkSession, path: str, indexed: bool = True) -> DataFrame:
    """Read a CSV export as text, columns named by the header. With
    ``indexed``, the leading ordinal column (blank header) is dropped, and so
    is a ``Unnamed: 0`` column if present."""
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    if indexed:
        df = df.drop(df.columns[0])
        if PANDAS_INDEX_COLUMN in df.columns:
            df = df.drop(PANDAS_INDEX_COLUMN)
    return df


def infer_types(df: DataFrame) -> DataFrame:
    """Infer each text column's type from all its present values in one
    aggregate: ``bigint`` when every present value is an integer numeral,
    else ``double`` when every one is a decimal numeral (exponent allowed),
    else ``string``; a column with no present value is ``string``. Empty
    fields do not vote; ``\\N``, ``NaN`` and surrounding spaces make a value
    text."""
    aggs = []
    for i, c in enumerate(df.columns):
        value = F.col(c)
        present = value.isNotNull() & (value != F.lit(""))
        aggs += [
            F.count_if(present).alias(f"_p{i}"),
            F.count_if(present & value.rlike(INFER_INTEGER)).alias(f"_i{i}"),
            F.count_if(present & value.rlike(INFER_DECIMAL)).alias(f"_d{i}"),
        ]
    totals = df.agg(*aggs)
    fields = []
    for i, c in enumerate(df.columns):
        p, n_int, n_dec = F.col(f"_p{i}"), F.col(f"_i{i}"), F.col(f"_d{i}")
        inferred = (
            F.when(p == 0, F.lit("string"))
            .when(n_int == p, F.lit("bigint"))
            .when(n_dec == p, F.lit("double"))
            .otherwise(F.lit("string"))
        )
        fields.append(F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("ordinal"), inferred.alias("inferred")))
    return totals.select(F.explode(F.array(*fields)).alias("f")).select("f.*")


_INFERRED_TYPES = {"bigint": "bigint", "double": "double", "string": "string"}


def read_csv(spark: SparkSession, path: str, schema=None, indexed: bool = False) -> DataFrame:
    """Read a CSV export with a header.

    With a ``schema`` (a ``StructType``), columns are matched to it **by
    name** (Spark would apply a schema by position, shifting every value when
    an ordinal column leads) and cast leniently: a value that does not cast
    becomes null. Without one, each column's type is inferred from all its
    values (see ``infer_types``) and applied the same way.
    """
    text = read_export(spark, path, indexed=indexed)
    if schema is None:
        kinds = {r["column"]: r["inferred"] for r in infer_types(text).collect()}
        return text.select(*[F.col(c).try_cast(_INFERRED_TYPES[kinds[c]]).alias(c) for c in text.columns])
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks column(s) {', '.join(missing)}")
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_indexed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an indexed export as text, without its ordinal column."""
    return read_export(spark, path, indexed=True)


def write_csv(df: DataFrame, path: str, index_by: list[str] | None = None) -> int | None:
    """Write ``df`` as a CSV export. With ``index_by``, rows are sorted by
    those columns first and the leading ordinal follows that order; the
    sorted rows are checkpointed to the shared folder so the ordinal is
    computed over one fixed copy. Without it, no ordinal is written."""
    if not index_by:
        write_export(df, path, ordinal=False)
        return None
    ordered = df.orderBy(*index_by).checkpoint(eager=True)
    return write_export(ordered, path, ordinal=True)
