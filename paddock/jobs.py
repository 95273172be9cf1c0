"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (one ``<table>.parquet`` per table) and returns a lazy DataFrame.

Jobs fix the parameters their question is asked with; the functions they call
(in ``paddock.plans``) take any parameters.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import (
    analytics,
    form,
    people,
    places,
    profiles,
    publish,
    quality,
    quarantine,
    reports,
    seasons,
    stages,
    summaries,
    timing,
    warehouse,
)
from paddock.schemas import LOAD_ORDER
from paddock.session import run_dir
from paddock.sources.raw import RaceData
from paddock.sources.tables import TableStore
from paddock.streaming import race_feed


def _t(spark: SparkSession, data_dir: str) -> RaceData:
    return RaceData(spark, data_dir)


def _on_tables(plan: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that asks ``plan`` its default question of a folder's tables."""

    @functools.wraps(plan)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return plan(RaceData(spark, data_dir))

    return job

# Analytical questions

driver_points = _on_tables(analytics.driver_points)
retirements_by_year = _on_tables(analytics.retirements_by_year)
pole_positions = _on_tables(analytics.pole_positions)
constructor_wins = _on_tables(analytics.constructor_wins)
races_per_circuit = _on_tables(analytics.races_per_circuit)
driver_wins = _on_tables(analytics.driver_wins)
circuit_locations = _on_tables(analytics.circuit_locations)
driver_details = _on_tables(analytics.driver_details)
constructor_details = _on_tables(analytics.constructor_details)
season_openers = _on_tables(analytics.season_openers)
results_by_year_rank = _on_tables(analytics.results_by_year_rank)
constructor_names = _on_tables(analytics.constructor_names)
constructor_driver_tenure = _on_tables(analytics.constructor_driver_tenure)
constructor_driver_tenure_all = _on_tables(analytics.constructor_driver_tenure_all)

# Season and career summaries

driver_season_summary = _on_tables(summaries.driver_season_summary)
driver_career_summary = _on_tables(summaries.driver_career_summary)
constructor_season_points = _on_tables(summaries.constructor_season_points)
retirements_by_status = _on_tables(summaries.retirements_by_status)
circuit_winners = _on_tables(summaries.circuit_winners)
grid_vs_finish = _on_tables(summaries.grid_vs_finish)
approx_distinct_drivers_per_season = _on_tables(summaries.approx_distinct_drivers_per_season)

# Lap and pit-stop timing

fastest_lap_per_race = _on_tables(timing.fastest_lap_per_race)
lap_time_summary = _on_tables(timing.lap_time_summary)
laps_led = _on_tables(timing.laps_led)
pit_stop_summary = _on_tables(timing.pit_stop_summary)
fastest_pit_stops = _on_tables(timing.fastest_pit_stops)
approx_lap_time_quantiles = _on_tables(timing.approx_lap_time_quantiles)

# Data quality

drop_race_schedule_columns = _on_tables(quality.drop_race_schedule_columns)
coerce_dates = _on_tables(quality.coerce_dates)
coerce_result_numbers = _on_tables(quality.coerce_result_numbers)
cast_sentinel_lenient = _on_tables(quality.cast_sentinel_lenient)
cast_sentinel_strict = _on_tables(quality.cast_sentinel_strict)
primary_key_violations = _on_tables(quality.primary_key_violations)
foreign_key_violations = _on_tables(quality.foreign_key_violations)
type_violations = _on_tables(quality.type_violations)
qualifying_conflicts = _on_tables(quality.qualifying_conflicts)
namesake_drivers = _on_tables(quality.namesake_drivers)

# Profiles

preview_rows = _on_tables(profiles.preview_rows)
table_info = _on_tables(profiles.table_info)
describe_numeric = _on_tables(profiles.describe_numeric)
approx_describe_numeric = _on_tables(profiles.approx_describe_numeric)
null_counts = _on_tables(profiles.null_counts)
sentinel_counts = _on_tables(profiles.sentinel_counts)
null_patterns = _on_tables(profiles.null_patterns)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_raw_tables(_t(spark, data_dir), run_dir(spark, "profile_raw_tables"))

# Warehouse

dim_date = _on_tables(warehouse.dim_date)
dim_race = _on_tables(warehouse.dim_race)
dim_circuit = _on_tables(warehouse.dim_circuit)
dim_driver = _on_tables(warehouse.dim_driver)
dim_constructor = _on_tables(warehouse.dim_constructor)
dim_status = _on_tables(warehouse.dim_status)
fact_race_results = _on_tables(warehouse.fact_race_results)
fact_race_results_strict = _on_tables(warehouse.fact_race_results_strict)
fact_lap_times = _on_tables(warehouse.fact_lap_times)
fact_constructor_standings = _on_tables(warehouse.fact_constructor_standings)
fact_driver_standings = _on_tables(warehouse.fact_driver_standings)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse into a new namespace under the shared folder."""
    return warehouse.build_warehouse(_t(spark, data_dir), f"{run_dir(spark, 'build_warehouse')}/warehouse")


# Pipeline stages


def clean_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.clean_raw_exports(_t(spark, data_dir), f"{run_dir(spark, 'clean_raw_exports')}/exports")


def read_indexed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.read_indexed_export(_t(spark, data_dir), f"{run_dir(spark, 'read_indexed_export')}/exports")


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.infer_raw_schema(_t(spark, data_dir), f"{run_dir(spark, 'infer_raw_schema')}/exports")


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tables into exports, then load them into source tables."""
    root = run_dir(spark, "load_source_tables")
    stages.clean_raw_exports(_t(spark, data_dir), f"{root}/exports", compression="gzip").collect()
    return stages.load_source_tables(spark, f"{root}/exports", f"{root}/source")


# Streams (each run consumes the table's files to the end, then returns the
# resulting table; rerunning on the same folder resumes from its checkpoint)


def stream_lap_times_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_feed.run_lap_ingest(spark, data_dir, run_dir(spark, "stream_lap_times_ingest"))


def stream_race_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_feed.run_running_order(spark, data_dir, run_dir(spark, "stream_race_order"))


def stream_pit_stop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_feed.run_pit_stop_totals(spark, data_dir, run_dir(spark, "stream_pit_stop_totals"))


def stream_pit_lane_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_feed.run_pit_lane_load(spark, data_dir, run_dir(spark, "stream_pit_lane_load"))


def stream_slowed_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_feed.run_slowed_field(spark, data_dir, run_dir(spark, "stream_slowed_field"))


def stream_driver_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_feed.run_driver_wins(spark, data_dir, run_dir(spark, "stream_driver_wins"))


def publish_query_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_query_records(_t(spark, data_dir), f"{run_dir(spark, 'publish_query_records')}/records")

# Further questions

season_calendar = _on_tables(summaries.season_calendar)
pole_conversion = _on_tables(summaries.pole_conversion)
hat_tricks = _on_tables(summaries.hat_tricks)
grand_slams = _on_tables(summaries.grand_slams)
grid_finish_correlation = _on_tables(summaries.grid_finish_correlation)
teammate_head_to_head = _on_tables(summaries.teammate_head_to_head)
constructor_reliability = _on_tables(summaries.constructor_reliability)
position_changes = _on_tables(timing.position_changes)
gap_to_leader = _on_tables(timing.gap_to_leader)
lap_time_consistency = _on_tables(timing.lap_time_consistency)
qualifying_gap_to_pole = _on_tables(timing.qualifying_gap_to_pole)
circuit_lap_records = _on_tables(timing.circuit_lap_records)
pit_stop_strategy = _on_tables(timing.pit_stop_strategy)
neutralised_laps = _on_tables(timing.neutralised_laps)
standings_check = _on_tables(seasons.standings_check)
season_champions = _on_tables(seasons.season_champions)
winning_streaks = _on_tables(seasons.winning_streaks)
teammate_ranking = _on_tables(seasons.teammate_ranking)
predict_finishing_order = _on_tables(seasons.predict_finishing_order)
title_odds = _on_tables(reports.title_odds)
pre_race_form = _on_tables(form.pre_race_form)
caution_stops = _on_tables(form.caution_stops)
points_with_subtotals = _on_tables(reports.points_with_subtotals)
nearest_circuits = _on_tables(places.nearest_circuits)
shorter_calendar = _on_tables(places.shorter_calendar)


def drivers_in_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each year's drivers, then count every span of years from those."""
    store = TableStore(spark, f"{run_dir(spark, 'drivers_in_any_span')}/tables")
    people.store_driver_sketches(_t(spark, data_dir), store)
    return people.drivers_in_any_span(store)


def race_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON record per race, and return them."""
    return reports.publish_race_documents(_t(spark, data_dir), f"{run_dir(spark, 'race_documents')}/races")


def _load_with_quarantine(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    stages.clean_raw_exports(_t(spark, data_dir), f"{root}/exports", compression="gzip").collect()
    report = quarantine.load_with_quarantine(spark, f"{root}/exports", f"{root}/source")
    TableStore(spark, f"{root}/source").register_views([*LOAD_ORDER, quarantine.SET_ASIDE], "source_")
    return report


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as CSV and load them, bad rows set aside. The written
    tables can be read in SQL as ``source_<table>``."""
    return _load_with_quarantine(spark, data_dir, run_dir(spark, "load_with_quarantine"))


def csv_to_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw tables over CSV exports and source tables to answers, a complete
    warehouse and a report on it."""
    root = run_dir(spark, "csv_to_warehouse_report")
    _load_with_quarantine(spark, data_dir, root)
    loaded = quarantine.stored_tables(spark, f"{root}/source")
    publish.publish_query_records(loaded, f"{root}/records")
    built = quarantine.build_from_sources(loaded, f"{root}/warehouse").filter("outcome != 'written'").collect()
    if built:
        raise RuntimeError(f"warehouse tables not written: {[row.table for row in built]}")
    return quarantine.season_country_report(spark, f"{root}/warehouse")
