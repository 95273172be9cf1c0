import datetime

import pytest

from paddock.plans import analytics
from paddock.sources.raw import RaceData
from support import assert_matches_sql, assert_sorted_by, raw_frames, rows_of, schema_of

CASES = [
    ("circuit_locations", analytics.CIRCUIT_LOCATIONS_SQL),
    ("driver_details", analytics.DRIVER_DETAILS_SQL),
    ("constructor_details", analytics.CONSTRUCTOR_DETAILS_SQL),
    ("season_openers", analytics.SEASON_OPENERS_SQL),
    ("constructor_names", analytics.CONSTRUCTOR_NAMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck_sf01, name, sql):
    df = getattr(analytics, name)(RaceData(spark, sf01))
    assert_matches_sql(df, duck_sf01, sql)


def test_schemas(spark, sf01):
    t = RaceData(spark, sf01)
    assert schema_of(analytics.driver_points(t)) == [("year", "int"), ("total_points", "double")]
    assert schema_of(analytics.retirements_by_year(t)) == [
        ("year", "int"),
        ("total_retirements", "bigint"),
        ("retirement_percentage", "double"),
    ]
    assert schema_of(analytics.results_by_year_rank(t)) == [
        ("date", "date"),
        ("country", "string"),
        ("name", "string"),
        ("forename", "string"),
        ("surname", "string"),
        ("rank", "int"),
    ]
    assert schema_of(analytics.constructor_driver_tenure(t)) == [
        ("ecurie", "string"),
        ("forname", "string"),
        ("surname", "string"),
        ("annee", "int"),
        ("debut", "int"),
        ("fin", "int"),
        ("nbr_gp", "bigint"),
    ]


def test_orders(spark, sf01):
    t = RaceData(spark, sf01)
    assert_sorted_by(rows_of(analytics.driver_points(t)), lambda r: r[0])
    assert_sorted_by(rows_of(analytics.retirements_by_year(t)), lambda r: r[0])
    none_first = lambda v: (v is not None, v or "")
    assert_sorted_by(
        rows_of(analytics.pole_positions(t)), lambda r: (-r[2], none_first(r[0]), none_first(r[1]))
    )
    assert_sorted_by(rows_of(analytics.constructor_wins(t)), lambda r: (-r[1], none_first(r[0])))
    assert_sorted_by(rows_of(analytics.driver_wins(t)), lambda r: (-r[2], none_first(r[0]), none_first(r[1])))
    assert_sorted_by(rows_of(analytics.races_per_circuit(t)), lambda r: (-r[2], none_first(r[0]), none_first(r[1])))
    assert_sorted_by(rows_of(analytics.season_openers(t)), lambda r: -r[0])
    assert_sorted_by(
        rows_of(analytics.results_by_year_rank(t)), lambda r: (r[0] is not None, r[0] or datetime.date.min)
    )
    assert_sorted_by(rows_of(analytics.constructor_names(t)), lambda r: (r[0].lower(), r[0]))
    assert_sorted_by(rows_of(analytics.constructor_details(t)), lambda r: (r[0].lower(), r[0]))
    assert_sorted_by(
        rows_of(analytics.constructor_driver_tenure(t)),
        lambda r: (-r[3], none_first(r[0]), none_first(r[1]), none_first(r[2])),
    )


@pytest.fixture(scope="module")
def hand(spark):
    """The small hand-worked case: namesakes, a null forename, an unknown
    status, a marker in position, a gap year and case-dependent team names."""
    return raw_frames(
        spark,
        {
            "circuits": [
                {"circuitId": 1, "name": "Alpha Ring", "country": "Spain"},
                {"circuitId": 2, "name": "Bêta Park", "country": "USA"},
                {"circuitId": 3, "name": "Unused", "country": "UK"},
            ],
            "races": [
                {"raceId": 10, "year": 2000, "round": 1, "circuitId": 1, "name": "A GP", "date": "2000-03-12"},
                {"raceId": 11, "year": 2000, "round": 2, "circuitId": 2, "name": "B GP", "date": "2000-10-01"},
                {"raceId": 12, "year": 2003, "round": 1, "circuitId": 1, "name": "A GP", "date": "2003-03-09"},
            ],
            "drivers": [
                {"driverId": 1, "forename": "Ann", "surname": "Lee"},
                {"driverId": 2, "forename": "Bo", "surname": "Kim"},
                {"driverId": 3, "forename": "Ann", "surname": "Lee"},
                {"driverId": 4, "forename": None, "surname": "Roe"},
            ],
            "constructors": [
                {"constructorId": 1, "name": "McX"},
                {"constructorId": 2, "name": "MBX"},
                {"constructorId": 3, "name": "Max"},
            ],
            "status_codes": [
                {"statusId": 1, "status": "Finished"},
                {"statusId": 4, "status": "Collision"},
                {"statusId": 23, "status": "Brakes"},
                {"statusId": 135, "status": "Brake duct"},
            ],
            "results": [
                {"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "position": "1", "points": 10.0, "statusId": 1},
                {"resultId": 2, "raceId": 10, "driverId": 2, "constructorId": 2, "position": "\\N", "points": 0.0, "statusId": 23},
                {"resultId": 3, "raceId": 11, "driverId": 2, "constructorId": 2, "position": "1", "points": 10.0, "statusId": 1},
                {"resultId": 4, "raceId": 11, "driverId": 1, "constructorId": 1, "position": "\\N", "points": 0.0, "statusId": 135},
                {"resultId": 5, "raceId": 11, "driverId": 3, "constructorId": 1, "position": "2", "points": None, "statusId": 999},
                {"resultId": 6, "raceId": 12, "driverId": 3, "constructorId": 1, "position": "1", "points": 10.0, "statusId": 1},
                {"resultId": 7, "raceId": 12, "driverId": 2, "constructorId": 2, "position": "\\N", "points": 0.0, "statusId": 4},
                # An exact copy of result 6: counts once everywhere.
                {"resultId": 6, "raceId": 12, "driverId": 3, "constructorId": 1, "position": "1", "points": 10.0, "statusId": 1},
            ],
            "qualifying": [
                {"qualifyId": 1, "raceId": 10, "driverId": 1, "position": 1},
                {"qualifyId": 2, "raceId": 10, "driverId": 2, "position": 2},
                {"qualifyId": 3, "raceId": 11, "driverId": 1, "position": 1},
            ],
        },
    )


def test_hand_case(hand):
    assert rows_of(analytics.driver_points(hand, "ann", "LEE")) == [(2000, 10.0), (2003, 10.0)]
    assert rows_of(analytics.retirements_by_year(hand)) == [(2000, 1, 20.0)]
    assert rows_of(analytics.pole_positions(hand)) == [("Ann", "Lee", 2)]
    assert rows_of(analytics.constructor_wins(hand)) == [("McX", 2), ("MBX", 1)]
    assert rows_of(analytics.races_per_circuit(hand)) == [("Alpha Ring", "Spain", 2), ("Bêta Park", "USA", 1)]
    assert rows_of(analytics.driver_wins(hand)) == [("Ann", "Lee", 1), ("Ann", "Lee", 1), ("Bo", "Kim", 1)]
    assert [r[0] for r in rows_of(analytics.season_openers(hand))] == [2003, 2000]
    assert rows_of(analytics.results_by_year_rank(hand, 2000, 1)) == [
        (datetime.date(2000, 3, 12), "Spain", "A GP", "Ann", "Lee", 1),
        (datetime.date(2000, 10, 1), "USA", "B GP", "Bo", "Kim", 1),
    ]
    assert rows_of(analytics.constructor_names(hand)) == [("Max",), ("MBX",), ("McX",)]
    assert rows_of(analytics.constructor_driver_tenure(hand, "mcx")) == [("McX", "Ann", "Lee", 4, 2000, 2003, 3)]


def test_unknown_name_gives_no_rows(hand):
    assert rows_of(analytics.driver_points(hand, "Nobody", "Here")) == []
