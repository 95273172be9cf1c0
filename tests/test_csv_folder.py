"""Jobs read a folder of CSV files as they read Parquet tables."""

from paddock import jobs
from paddock.sources.exports import write_export
from paddock.sources.raw import RaceData, csv_path
from support import assert_rows_equal, rows_of


def test_csv_tables_answer_like_parquet(spark, sf001, tmp_path):
    t = RaceData(spark, sf001)
    for name in ("results", "races", "drivers", "circuits"):
        write_export(t.table(name), csv_path(str(tmp_path), name), ordinal=False)
    back = RaceData(spark, str(tmp_path))
    assert back.has("races") and not back.has("lap_times")
    assert back.results.dtypes == t.results.dtypes
    assert_rows_equal(rows_of(back.races), rows_of(t.races))
    for job in (jobs.driver_wins, jobs.circuit_locations, jobs.season_openers):
        assert_rows_equal(rows_of(job(spark, str(tmp_path))), rows_of(job(spark, sf001)))


def test_one_csv_file_with_other_columns(spark, tmp_path):
    (tmp_path / "seasons.csv").write_text('url,year,note\n"a ""b""\nc",1999,x\n,junk,\n')
    assert rows_of(RaceData(spark, str(tmp_path)).seasons.select("year", "url")) == [(1999, 'a "b"\nc'), (None, None)]
