"""Outages, list execution, backtest scenarios and fill passes on hand-made rows."""

import datetime as dt

import pytest

from linkaudit.operators import allocate, evaluate, repair, service, shifts

KEYS = ["day_type", "plan"]


def day(n: int) -> dt.date:
    return dt.date(2026, 9, n)


def test_outages_split_at_a_success_and_span_days_without_tests(spark):
    rows = [(1, 1, "E"), (1, 2, "F"), (1, 2, "N"), (1, 5, "F"), (1, 6, "F"), (1, 6, "E"), (1, 7, "F"), (2, 3, None)]
    tests = spark.createDataFrame([(s, day(d), st) for s, d, st in rows], "site_id long, test_date date, status string")
    found = sorted(tuple(r) for r in service.site_outages(tests).collect())
    assert found == [
        (1, day(2), day(5), 2, 3, day(1), False),
        (1, day(7), day(7), 1, 1, day(6), True),
        (2, day(3), day(3), 1, 1, None, True),
    ]


def test_the_later_of_two_lists_of_one_day_is_in_force(spark):
    at = lambda d, h: dt.datetime(2026, 9, d, h)
    lists = spark.createDataFrame([("hab", at(1, 5)), ("hab", at(3, 5)), ("hab", at(3, 9)), ("hab", at(9, 5))], "day_type string, published_at timestamp_ntz")
    found = {(r.published_at, r.test_date.day) for r in service.days_in_force(lists, day(5)).collect()}
    assert found == {(at(1, 5), 1), (at(1, 5), 2), (at(3, 9), 3), (at(3, 9), 4)}


def test_scenarios_repeat_listed_tests_once(spark):
    tests = spark.createDataFrame([("hab", 1, 6), ("hab", 1, 6), ("hab", 2, 6), ("fds", 1, 6)], "day_type string, site_id long, hour int")
    listed = spark.createDataFrame([("hab", 1, 6), ("hab", 1, 6)], tests.schema)
    found = sorted(tuple(r) for r in evaluate.scenarios(tests, {"schedule": listed}).collect())
    fleet = [("fds", 1, 6, "fleet"), ("hab", 1, 6, "fleet"), ("hab", 1, 6, "fleet"), ("hab", 2, 6, "fleet")]
    assert found == sorted([*fleet, ("hab", 1, 6, "schedule"), ("hab", 1, 6, "schedule")])


@pytest.fixture(scope="module")
def loads(spark):
    return spark.createDataFrame([("hab", "p", 6, 3, 1), ("hab", "p", 7, 3, 3)], "day_type string, plan string, hour int, quota long, load long")


@pytest.fixture(scope="module")
def placed(spark):
    rows = [("hab", "p", 6, 0, 2), *[("hab", "p", 7, i, i + 1) for i in range(3)]]
    return spark.createDataFrame(rows, "day_type string, plan string, hour int, slot int, site_id long")


def test_reliable_fill_takes_sites_in_order_while_there_is_room(spark, loads, placed):
    reliable = spark.createDataFrame([("hab", "p", s, h) for s in (5, 4, 3, 2) for h in (6, 7)], "day_type string, plan string, site_id long, hour int")
    found = sorted(tuple(r) for r in allocate.fill_reliable(reliable, placed, loads, KEYS).collect())
    assert found == [("hab", "p", 6, 1, 3, "4.mc_hora"), ("hab", "p", 6, 2, 4, "4.mc_hora")]


def test_ranked_fill_skips_sites_already_in_the_hour(spark, loads, placed):
    ranked = spark.createDataFrame([("hab", "p", 9, 1), ("hab", "p", 2, 2), ("hab", "p", 1, 3), ("hab", "p", 3, 4)], "day_type string, plan string, site_id long, rank int")
    found = sorted(tuple(r) for r in allocate.fill_ranked(ranked, placed, loads, KEYS).collect())
    assert found == [("hab", "p", 6, 1, 9, "5.mc"), ("hab", "p", 6, 2, 1, "5.mc")]


def test_replacements_are_reliable_and_on_no_beam(spark):
    rates = spark.createDataFrame([("hab", "p", s, 4, r) for s, r in ((1, 1.0), (2, 0.9), (3, 1.0), (4, None))], "day_type string, plan string, site_id long, passes long, pass_rate double")
    beams = spark.createDataFrame([(1, -1), (2, -1), (3, 12), (4, -1)], "site_id long, beam int")
    assert [r.site_id for r in repair.replacement_pool(rates, beams, KEYS).collect()] == [1]


def test_open_outages_count_as_watched_not_as_repaired(spark):
    # Site 1: down for 2 days, repaired; site 2: repaired after 4; site 3: down for 3 days and still so; site 4 has no region.
    rows = [(1, 1, "F"), (1, 3, "E"), (2, 1, "F"), (2, 5, "E"), (3, 1, "F"), (3, 4, "N"), (4, 2, "F"), (4, 3, "E")]
    tests = spark.createDataFrame([(s, day(d), st) for s, d, st in rows], "site_id long, test_date date, status string")
    register = spark.createDataFrame([(i, i, "x") for i in (1, 2, 3)] + [(0, 1, "old")], "register_id long, site_id long, state string")
    found = {(r.state, r.days): (r.at_risk, r.repaired, r.still_down) for r in service.outage_repair_times(tests, register).collect()}
    assert found == {("x", 2): (3, 1, pytest.approx(2 / 3)), ("x", 4): (1, 1, 0.0), (None, 1): (1, 1, 0.0)}


def test_fleet_estimate_weighs_sites_not_tests(spark):
    """Site 1 is listed in two hours and passes nearly always; site 2 is listed once and fails."""
    rows = [("hab", 1, 6, "SI")] * 8 + [("hab", 1, 7, "SI"), ("hab", 1, 7, "NO"), ("hab", 2, 6, "NO"), ("hab", 2, 9, "SI"), ("hab", 3, 9, "SI")]
    tests = spark.createDataFrame([(*r, "E", None) for r in rows], "day_type string, site_id long, hour int, meets_plan string, status string, plan string")
    lists = spark.createDataFrame([("hab", 1, 6), ("hab", 1, 7), ("hab", 2, 6), ("hab", 2, 6)], "day_type string, site_id long, hour int")
    (row,) = evaluate.fleet_compliance(tests, lists).collect()
    spread = ((0.75 - 0.375) ** 2 * 2) ** 0.5
    assert tuple(row) == ("hab", "all", 2, 0.375, pytest.approx(1.96 * spread / 2**0.5), 9 / 11, pytest.approx((0.75 + 0.5 + 1) / 3))


def test_speed_shift_is_found_where_it_happened(spark):
    daily = [(1, d, 1.0 + d % 2 / 100 - (d > 12) / 2) for d in range(1, 29)]  # half as fast from the 13th on
    daily += [(2, d, 0.1) for d in range(1, 15)] + [(3, d, 1.0) for d in range(1, 14)]
    df = spark.createDataFrame([(s, day(d), v) for s, d, v in daily], "site_id long, test_date date, ratio double")
    slower, steady = sorted(shifts.speed_shifts(df).collect())
    assert (slower.site_id, slower.shift_date, slower.days, slower.lasting) == (1, day(13), 28, True)
    assert (slower.before, slower.after) == (pytest.approx(1.005), pytest.approx(0.505))
    assert tuple(steady) == (2, day(8), 0.1, 0.1, 14, None, None)
