"""Live race feeds with Structured Streaming.

Race tables arrive as files; each feed reads them as a stream, keeps its
running state in the checkpointed state store (RocksDB), and writes results
so that a stopped job restarted on the same checkpoint continues where it
left off, without losing or doubling anything:

* ``ingest_lap_times`` appends each new lap once to a lap table (file sink
  with its own commit log); a lap key seen before, in the same or an earlier
  batch, is dropped by the state store, and late laps are always accepted
  (no watermark, so nothing is dropped for lateness).
* the running aggregates (``running_order``, ``pit_stop_totals``,
  ``live_driver_wins``) emit only the groups a batch changed (update mode);
  ``publish_updates`` writes those rows, stamped with the batch id, to a
  changelog table partitioned by batch (a replayed batch replaces its own
  earlier attempt), and ``current_view`` reads the latest row per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paddock.functions.dates import to_date_strict
from paddock.functions.numbers import is_number_win
from paddock.operators.dedup import LAP_KEY
from paddock.session import DEFAULT_CONF
from paddock.sources import files
from paddock.sources.raw import RaceData, raw_path, raw_schema
from paddock.sources.tables import TableStore


RACE_DRIVER = ["raceId", "driverId"]
# A stop's clock time.
STOP_CLOCK = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
SLOWED = "raceId long, lap int, drivers long, lap_pace double, race_pace double"

# Files in one micro-batch. A large backlog is consumed whole, in many batches, so
# a failure costs one of them.
FILES_PER_BATCH = 500

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _keep_state_on_disk(spark: SparkSession) -> None:
    """Keep stream state in RocksDB on any session: the default store holds
    every key in executor memory."""
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])


def table_stream(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table's files as a stream (files are picked up in arrival
    order). A table stored as one file is read through its folder with a
    file-name filter, since a file stream watches folders."""
    path = raw_path(data_dir, table)
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])
    return reader.parquet(path)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- lap ingestion --------------------------------------------------------------


def ingest_lap_times(laps: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append every new lap once to the Parquet lap table at ``table_dir``.

    The state store remembers every lap key ingested, so a key repeated in a
    later batch adds nothing; the file sink's commit log and the checkpoint
    make a restart resume from the last committed batch.
    """
    _keep_state_on_disk(laps.sparkSession)
    accepted = laps.select(*LAP_KEY, "position", "milliseconds").dropDuplicates(LAP_KEY)
    writer = (
        accepted.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_lap_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested laps (only files the sink committed)."""
    return spark.read.schema(
        "raceId bigint, driverId bigint, lap int, position int, milliseconds bigint"
    ).parquet(table_dir)


# -- running aggregates -----------------------------------------------------------


def running_order(laps: DataFrame) -> DataFrame:
    """Per race and driver: the highest lap seen and the position on it.
    Repeated rows of a lap are identical, so the maximum of (lap, position)
    is the latest lap's row; late laps simply raise or keep the maximum."""
    return laps.groupBy("raceId", "driverId").agg(
        F.max(F.struct("lap", "position")).alias("latest")
    ).select("raceId", "driverId", F.col("latest.lap").alias("last_lap"), F.col("latest.position").alias("position"))


def pit_stop_totals(stops: DataFrame) -> DataFrame:
    """Per race and driver: distinct stop numbers and total stop time over
    distinct rows. Whole-row copies are dropped by the state store, even
    across batches."""
    return (
        stops.dropDuplicates()
        .groupBy("raceId", "driverId")
        .agg(F.collect_set("stop").alias("stop_numbers"), F.sum("milliseconds").alias("total_ms"))
        .select("raceId", "driverId", F.size("stop_numbers").cast("bigint").alias("stops"), "total_ms")
    )


def live_driver_wins(results: DataFrame) -> DataFrame:
    """Wins per driver id. Only winning results enter the state store's
    per-result memory, so its size follows the number of races, not of
    results. Names are attached when the view is read: a corrected name must
    not start a new count."""
    wins = results.filter(is_number_win("position")).select("resultId", "driverId").dropDuplicates(["resultId"])
    return wins.groupBy("driverId").agg(F.count(F.lit(1)).alias("victories"))


def pit_lane_load(stops: DataFrame, races: DataFrame, late_by: str = "400 days") -> DataFrame:
    """Pit stops in each ten minutes of a race, by the race's date and the stop's clock time.

    A stop may arrive ``late_by`` after newer ones. Older windows, and the memory of rows
    seen, are dropped from the state. Moments are kept as seconds of UTC, so the session's
    time zone changes nothing.
    """
    day = F.unix_date(to_date_strict("date"))
    dated = stops.join(races.select("raceId", day.alias("day")).filter("day IS NOT NULL"), "raceId")
    parts = [F.regexp_extract("time", STOP_CLOCK, i).cast("long") for i in (1, 2, 3)]
    timed = dated.filter(F.col("time").rlike(STOP_CLOCK)).withColumn(
        "moment", F.timestamp_seconds(F.col("day").cast("long") * 86400 + parts[0] * 3600 + parts[1] * 60 + parts[2])
    )
    known = timed.withWatermark("moment", late_by).dropDuplicates([*stops.columns, "moment"])
    counted = known.groupBy("raceId", F.window("moment", "10 minutes").alias("window")).agg(F.count(F.lit(1)).alias("stops"))
    minute = F.pmod(F.unix_seconds("window.start"), F.lit(86400)) / 60
    return counted.select("raceId", F.format_string("%02d:%02d", F.floor(minute / 60), F.floor(minute % 60)).alias("window_start"), "stops")


def _slowed_laps(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One race's open warnings after a batch, and a row without a lap that stands for the
    race itself. The state holds driver, lap and time of each lap seen."""
    held = np.frombuffer(state.get[0], np.int64).reshape(-1, 3) if state.exists else np.zeros((0, 3), np.int64)
    new = [b.loc[b["milliseconds"].notna(), ["driverId", "lap", "milliseconds"]].to_numpy(np.int64) for b in batches]
    laps = np.unique(np.concatenate([held, *new]), axis=0)
    state.update((laps.tobytes(),))
    paces = pd.DataFrame(laps, columns=["driver", "lap", "ms"]).groupby("lap")["ms"].agg(["count", "median"])
    race = paces["median"].median()
    slow = paces[paces["median"] * 5 >= race * 6]
    yield pd.DataFrame({
        "raceId": key[0], "lap": pd.array([None, *slow.index], "Int32"), "drivers": pd.array([None, *slow["count"]], "Int64"),
        "lap_pace": [np.nan, *slow["median"]], "race_pace": race,
    })


def slowed_field(laps: DataFrame) -> DataFrame:
    """Laps on which the whole field is slowed, by the rule of ``neutralised_laps``, for each
    race that a batch brings laps of. All its open warnings come again each time, so one
    that is missing is withdrawn. The state holds a race's laps."""
    return laps.select("raceId", "driverId", "lap", "milliseconds").groupBy("raceId").applyInPandasWithState(
        _slowed_laps, SLOWED, "laps binary", "update", GroupStateTimeout.NoTimeout
    )


def open_warnings(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """The warnings of each race's latest batch."""
    log = TableStore(spark, store_dir).read(table)
    latest = log.groupBy("raceId").agg(F.max("_batch").alias("_batch"))
    return log.join(latest, ["raceId", "_batch"]).filter("lap IS NOT NULL").drop("_batch")


def publish_updates(
    updates: DataFrame,
    store_dir: str,
    table: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each batch's changed groups to a changelog table, stamped with
    the batch id. Each batch is a partition of its own, which a replay after a
    crash replaces, so nothing doubles."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, store_dir)
        store.write(table, batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch=str(batch_id))

    _keep_state_on_disk(updates.sparkSession)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_view(spark: SparkSession, store_dir: str, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key in a changelog table: that of the highest batch."""
    store = TableStore(spark, store_dir)
    if not store.exists(table):
        raise FileNotFoundError(f"no changelog {table} in {store_dir}")
    log = store.read(table)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("v")).select(*keys, "v.*")


# -- whole runs ----------------------------------------------------------------------


def run_lap_ingest(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    laps = table_stream(spark, data_dir, "lap_times", max_files_per_trigger)
    _finish(ingest_lap_times(laps, f"{root}/lap_table", f"{root}/checkpoints/lap_table"))
    return read_lap_table(spark, f"{root}/lap_table")


def run_running_order(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    laps = table_stream(spark, data_dir, "lap_times", max_files_per_trigger)
    _finish(publish_updates(running_order(laps), f"{root}/views", "running_order", f"{root}/checkpoints/running_order"))
    return current_view(spark, f"{root}/views", "running_order", RACE_DRIVER)


def run_pit_stop_totals(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    stops = table_stream(spark, data_dir, "pit_stops", max_files_per_trigger)
    _finish(publish_updates(pit_stop_totals(stops), f"{root}/views", "pit_stop_totals", f"{root}/checkpoints/pit_stop_totals"))
    return current_view(spark, f"{root}/views", "pit_stop_totals", RACE_DRIVER)


def run_driver_wins(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    results = table_stream(spark, data_dir, "results", max_files_per_trigger)
    drivers = spark.read.parquet(raw_path(data_dir, "drivers"))
    _finish(publish_updates(live_driver_wins(results), f"{root}/views", "driver_wins", f"{root}/checkpoints/driver_wins"))
    wins = current_view(spark, f"{root}/views", "driver_wins", ["driverId"])
    return wins.join(drivers.select("driverId", "forename", "surname"), "driverId", "left").select(
        "driverId", "forename", "surname", "victories"
    )


def run_pit_lane_load(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    stops = table_stream(spark, data_dir, "pit_stops", max_files_per_trigger)
    races = RaceData(spark, data_dir).races
    _finish(publish_updates(pit_lane_load(stops, races), f"{root}/views", "pit_lane_load", f"{root}/checkpoints/pit_lane_load"))
    return current_view(spark, f"{root}/views", "pit_lane_load", ["raceId", "window_start"])


def run_slowed_field(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    laps = table_stream(spark, data_dir, "lap_times", max_files_per_trigger)
    _finish(publish_updates(slowed_field(laps), f"{root}/views", "slowed_field", f"{root}/checkpoints/slowed_field"))
    return open_warnings(spark, f"{root}/views", "slowed_field")


# Reference SQL for the tables each feed ends with once its input is consumed.

STREAM_LAP_TIMES_INGEST_SQL = """
SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times
"""

STREAM_RACE_ORDER_SQL = """
SELECT DISTINCT l.raceId, l.driverId, l.lap AS last_lap, l.position
FROM lap_times l
JOIN (SELECT raceId, driverId, MAX(lap) AS last_lap FROM lap_times GROUP BY raceId, driverId) m
  ON m.raceId = l.raceId AND m.driverId = l.driverId AND m.last_lap = l.lap
"""

STREAM_PIT_STOP_TOTALS_SQL = """
SELECT raceId, driverId, COUNT(DISTINCT stop) AS stops, SUM(milliseconds) AS total_ms
FROM (SELECT DISTINCT * FROM pit_stops)
GROUP BY raceId, driverId
"""


def _stream_driver_wins_sql() -> str:
    from paddock.functions.rules_sql import sql_is_win

    return f"""
SELECT w.driverId, d.forename, d.surname, w.victories
FROM (SELECT driverId, COUNT(*) AS victories FROM (SELECT DISTINCT * FROM results)
      WHERE {sql_is_win('position')} GROUP BY driverId) w
LEFT JOIN drivers d ON d.driverId = w.driverId
"""


STREAM_DRIVER_WINS_SQL = _stream_driver_wins_sql()
