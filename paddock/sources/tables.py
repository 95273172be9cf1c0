"""Named tables in a folder: plain Parquet, partitioned by the batch that brought the rows.

Each write names its batch and replaces that batch alone (Spark's dynamic partition
overwrite), so a job that is run again replaces its own rows and never adds them twice.
Spark moves the files into place once all are written; a job stopped before that leaves
the table as it was. Any Parquet reader can read the folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.integrity import with_leading_part
from paddock.session import settled
from paddock.sources import files

BATCH = "load_batch"
# The batch without rows that gives a new table its columns.
NO_ROWS = "none"


class TableStore:
    """The tables of one folder, e.g. ``source`` or ``warehouse``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path(name)}/{BATCH}={NO_ROWS}/_SUCCESS")

    def has_data(self, name: str) -> bool:
        """Whether any batch was written to the table (no Spark job)."""
        folders = files.list_names(self.spark, self.path(name))
        return any(f.startswith(f"{BATCH}=") and f != f"{BATCH}={NO_ROWS}" for f in folders)

    def create(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table unless it exists; True when created."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH}={NO_ROWS}")
        return True

    def read(self, name: str, batches: Sequence[str] | None = None, others: Sequence[str] = ()) -> DataFrame:
        """The table's rows: all, those of some ``batches``, or all but ``others``."""
        if not self.exists(name):
            raise FileNotFoundError(f"no table {name} in {self.root}")
        rows = self.spark.read.parquet(self.path(name))
        if batches is not None:
            rows = rows.filter(F.col(BATCH).isin(*batches))
        if others:
            rows = rows.filter(~F.col(BATCH).isin(*others))
        return rows.drop(BATCH)

    def register_views(self, names: Sequence[str], prefix: str = "") -> None:
        """Make tables readable in SQL as ``prefix`` plus their name. A view shows
        the files of now; register again after a later write."""
        for name in names:
            self.read(name).createOrReplaceTempView(f"{prefix}{name}")

    def write(self, name: str, df: DataFrame, batch: str = "all") -> None:
        """Make ``df`` the table's rows of this batch, whatever it held before. The
        table is created if need be. ``df`` may not read the table itself."""
        self.create(name, df.schema)
        folder = f"{self.path(name)}/{BATCH}={batch}"
        if files.exists(self.spark, folder) and df.isEmpty():
            # A dynamic overwrite leaves a batch alone that gets no rows.
            df.write.mode("overwrite").parquet(folder)
            return
        writer = df.withColumn(BATCH, F.lit(batch)).write.mode("overwrite").partitionBy(BATCH)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(name))

    def remove(self, name: str, gone: DataFrame, keys: Sequence[str], others: Sequence[str] = ()) -> None:
        """Take out the rows whose ``keys`` are in ``gone``, except from the batches ``others``.
        Only batches that hold such rows are written again."""
        held = self.spark.read.parquet(self.path(name))
        gone = gone.select(*keys)
        found = held.filter(~F.col(BATCH).isin(*others)) if others else held
        for row in with_leading_part(found, gone, keys).join(gone, list(keys), "left_semi").select(BATCH).distinct().collect():
            rest = self.read(name, [row[BATCH]])
            self.write(name, settled(rest.join(gone, list(keys), "left_anti").select(*rest.columns), f"rest_{name}"), row[BATCH])
