import datetime as dt

import pytest

from tessera.plans import accidents as acc
from tests.oracle import assert_matches_sql

REPORT_SQL = [
    ("accident_cleaning_job", acc.ACCIDENT_CLEANING_SQL),
    ("fatalities_by_country_job", acc.FATALITIES_BY_COUNTRY_SQL),
    ("fatalities_by_weekday_job", acc.FATALITIES_BY_WEEKDAY_SQL),
    ("deadliest_weekday_job", acc.DEADLIEST_WEEKDAY_SQL),
    ("fatalities_by_year_job", acc.FATALITIES_BY_YEAR_SQL),
    ("zero_fatality_operator_count_job", acc.ZERO_FATALITY_OPERATOR_COUNT_SQL),
    ("zero_fatality_operators_job", acc.ZERO_FATALITY_OPERATORS_SQL),
    ("top_countries_job", acc.TOP_COUNTRIES_SQL),
    ("top_aircraft_types_job", acc.TOP_AIRCRAFT_TYPES_SQL),
    ("top_locations_job", acc.TOP_LOCATIONS_SQL),
    ("category_fatality_share_job", acc.CATEGORY_FATALITY_SHARE_SQL),
    ("country_map_totals_job", acc.COUNTRY_MAP_TOTALS_SQL),
]


@pytest.mark.parametrize("name,sql", REPORT_SQL, ids=[n for n, _ in REPORT_SQL])
def test_accident_queries_match_reference_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(acc, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", REPORT_SQL[:6], ids=[n for n, _ in REPORT_SQL[:6]])
def test_accident_queries_on_odd_rows(spark, data_root, name, sql):
    odd = data_root.rstrip("/") + "/odd"
    assert_matches_sql(getattr(acc, name)(spark, odd), sql, odd)


def _raw(spark, rows):
    schema = ", ".join(f"{c} string" for c in acc.CLEAN_COLUMNS[1:])
    return spark.createDataFrame(rows, "row_id bigint, " + schema)


def test_all_seven_weekdays_and_category_share(spark):
    base = [None] * 9
    rows = []
    for i, (d, f, cat) in enumerate(
        [("01-JAN-2024", "2", "A1"), ("03-JAN-2024", "9", "A2"), (None, "4", "U1"), ("04-jan-2024", "5 + 2", "C1"),
         ("05-JAN-2024", "0", None), ("06-JAN-2024", "1", "U1"), ("07-JAN-2024", "1", "O2"), ("02-JAN-2024", "05", "H1")]
    ):
        r = list(base)
        r[0], r[4], r[7] = d, f, cat
        rows.append((i, *r))
    cleaned = acc.clean_accidents(_raw(spark, rows), skip=0)
    days = sorted(tuple(r) for r in acc.fatalities_by_weekday(cleaned).collect())
    assert [d[0] for d in days] == [1, 2, 3, 4, 5, 6, 7]
    assert days[2] == (3, "Wednesday", 9)
    assert acc.deadliest_weekday(cleaned).first().day_order == 3
    share = {r.cat: (r.fatalities, r.pct) for r in acc.category_fatality_share(cleaned).collect()}
    assert share["A"] == (11, pytest.approx(11 * 100 / 29, abs=0.05))
    assert "U1" in share and None not in share


def test_example_category_share(spark):
    rows = [(i, None, None, None, None, f, None, None, c, None) for i, (c, f) in enumerate([("A1", "5"), ("A2", "1"), ("U1", "2"), ("C1", "0"), (None, "3")])]
    out = sorted(tuple(r) for r in acc.category_fatality_share(acc.clean_accidents(_raw(spark, rows), skip=0)).collect())
    assert out == [("A", 6, 75.0), ("U1", 2, 25.0)]


def test_skip_drops_lowest_ids_not_positions(spark):
    rows = [(i * 3, "02-AUG-1999", None, None, None, "1", None, None, None, "1999") for i in range(10)]
    out = acc.clean_accidents(_raw(spark, rows), skip=4)
    assert sorted(r.row_id for r in out.collect()) == [12, 15, 18, 21, 24, 27]
    assert out.first().date == dt.date(1999, 8, 2)
