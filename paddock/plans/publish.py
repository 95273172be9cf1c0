"""The thirteen analytical questions, run with their parameters and written
as named JSON records (the serving stage as a batch job)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import analytics
from paddock.plans.stages import CONCURRENT_TABLES, for_each_table
from paddock.sources.records import write_records

__all__ = ["PUBLISHED", "publish_query_records", "write_records"]

# Question name -> the plan that answers it (called with the tables and any
# parameters given for that question).
PUBLISHED = (
    ("driver_points", analytics.driver_points),
    ("retirements_by_year", analytics.retirements_by_year),
    ("pole_positions", analytics.pole_positions),
    ("constructor_wins", analytics.constructor_wins),
    ("races_per_circuit", analytics.races_per_circuit),
    ("driver_wins", analytics.driver_wins),
    ("circuit_locations", analytics.circuit_locations),
    ("driver_details", analytics.driver_details),
    ("constructor_details", analytics.constructor_details),
    ("season_openers", analytics.season_openers),
    ("results_by_year_rank", analytics.results_by_year_rank),
    ("constructor_names", analytics.constructor_names),
    ("constructor_driver_tenure", analytics.constructor_driver_tenure),
)


def publish_query_records(
    t,
    out_dir: str,
    parallel: int = CONCURRENT_TABLES,
    params: dict[str, dict[str, object]] | None = None,
) -> DataFrame:
    """Write each question's answer under ``out_dir/<question>`` as JSON
    records; returns one row per question with its path and record count.
    ``params`` maps a question to the parameters it is asked with (for
    example ``{"driver_points": {"forename": "Ann", "surname": "Lee"}}``);
    others use their defaults. The questions are independent and run as
    concurrent Spark jobs."""
    spark: SparkSession = t.spark
    params = dict(params or {})
    unknown = set(params) - {name for name, _ in PUBLISHED}
    if unknown:
        raise ValueError(f"no published question named {sorted(unknown)}")

    def publish(item) -> tuple[str, str, int]:
        name, ask = item
        path = f"{out_dir.rstrip('/')}/{name}"
        write_records(ask(t, **params.get(name, {})), path)
        return (name, path, spark.read.json(path).count())

    report = for_each_table(publish, PUBLISHED, parallel)
    return spark.createDataFrame(report, "query string, path string, records bigint")
