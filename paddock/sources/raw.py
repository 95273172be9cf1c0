"""Access to the raw racing tables: one Parquet dataset or CSV export per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.schemas import SPARK_TYPES, TABLES
from paddock.sources import files
from paddock.sources.exports import read_export


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def csv_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.csv"


def raw_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, SPARK_TYPES[t](), True) for c, t in TABLES[table].raw])


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table. The scan is lazy: Catalyst prunes it to the columns
    and row groups a query actually uses.

    Where there is no ``<table>.parquet``, a CSV file or folder ``<table>.csv`` is
    read instead. Its columns are matched by name; other columns are left out, those
    it lacks are null, and so is a value that doesn't fit its column's type.
    """
    path = raw_path(data_dir, table)
    if files.exists(spark, path) or not files.exists(spark, csv_path(data_dir, table)):
        return spark.read.parquet(path)
    text = read_export(spark, csv_path(data_dir, table), indexed=False)
    found = set(text.columns)
    return text.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name) for f in raw_schema(table).fields
    ])


class RaceData:
    """The raw tables of one data folder, read lazily by attribute.

    ``t = RaceData(spark, folder)`` then ``t.results``, ``t.races`` ... Each
    attribute is a fresh lazy scan, so queries never share cached state.
    """

    keyed = False

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def has(self, name: str) -> bool:
        """Whether the folder holds this table (optional tables may be absent)."""
        return any(files.exists(self.spark, path(self.data_dir, name)) for path in (raw_path, csv_path))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


class FrameSet:
    """Tables given as DataFrames (tests, or tables derived by an earlier job),
    with the same attribute access as ``RaceData``. ``keyed`` tells that no two rows of
    a table share a key, as a load leaves them, so that nobody need look for copies."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame], keyed: bool = False):
        self.spark = spark
        self.keyed = keyed
        self.frames = frames

    def table(self, name: str) -> DataFrame:
        return self.frames[name]

    def has(self, name: str) -> bool:
        return name in self.frames

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("frames", {})
        if name in frames:
            return frames[name]
        raise AttributeError(name)
