"""Forecasts, quantiles from daily sketches, and outages that sites share."""

import datetime as dt
import random

import pytest

from linkaudit.operators import forecast, shared_outages, speed_sketches

FOREVER = float("inf")


def day(n: int) -> dt.date:
    return dt.date(2026, 9, 1) + dt.timedelta(days=n - 1)


def speeds(spark, rows):
    return spark.createDataFrame([(s, h, day(d), float(v)) for s, h, d, v in rows], "site_id long, hour int, test_date date, speed double")


def test_recent_days_count_more(spark):
    df = speeds(spark, [(1, 8, 1, 100), (1, 8, 3, 400), (1, 8, 5, 999)])
    found = {r.half_life: r for r in forecast.expected_speeds(df, day(5), [2.0, FOREVER]).where("hour = 8").collect()}
    # Ages of 4 and 2 days: a quarter and a half of a day's weight.  The day of the forecast itself is unknown.
    assert found[2.0].level == pytest.approx((100 / 4 + 400 / 2) / (3 / 4))
    assert (found[FOREVER].level, found[FOREVER].days) == (250, 2)


def test_hours_without_tests_follow_the_fleet(spark):
    rows = [(1, h, d, v) for d in (1, 2) for h, v in ((8, 50), (9, 150))] + [(2, 8, 1, 10)]
    found = {(r.site_id, r.hour): r for r in forecast.expected_speeds(speeds(spark, rows), day(9), [FOREVER]).collect()}
    assert len(found) == 2 * 15
    assert (found[2, 9].days, found[2, 9].expected) == (0, pytest.approx(15))
    assert found[2, 20].expected == 10  # no site was tested at 20
    assert 10 * 0.5 < found[2, 8].expected < 10  # its own pattern is flat, the fleet's is slow at 8


def test_sites_without_speed_have_a_forecast_of_zero(spark):
    found = forecast.expected_speeds(speeds(spark, [(1, 8, 1, 0), (2, 8, 1, 5)]), day(2), [7.0])
    assert {r.expected for r in found.where("site_id = 1").collect()} == {0.0}
    assert forecast.expected_speeds(speeds(spark, []), day(2), [7.0]).count() == 0


def test_errors_weigh_sites_alike_and_use_earlier_days_only(spark):
    rows = [(s, 8, d, 100) for s in (1, 2) for d in (1, 2)] + [(1, 8, d, 110) for d in (3, 4, 5)] + [(2, 8, 3, 130), (2, 8, 6, 0)]
    (row,) = forecast.forecast_errors(speeds(spark, rows), day(3), day(6), [FOREVER]).collect()
    assert tuple(row) == (FOREVER, 2, 4, pytest.approx(20), pytest.approx(20))


def test_merged_sketches_come_close_to_exact_quantiles(spark):
    draw = random.Random(5)
    values = [(day(1 + i % 10), "p", "E", draw.lognormvariate(9, 1)) for i in range(40_000)]
    values += [(day(3), "p", "F", 1.0), (day(3), "p", "E", None), (day(3), None, "E", 7.0)]
    tests = spark.createDataFrame(values, "test_date date, plan string, status string, down_kbps double")
    sketches = speed_sketches.daily_sketches(tests).cache()
    found = {r.plan: r for r in speed_sketches.range_quantiles(sketches, day(2), day(5)).collect()}
    exact = sorted(v for d, p, s, v in values if p and v and s == "E" and day(2) <= d <= day(5))
    assert found["p"].tests == len(exact)
    for share, value in zip(speed_sketches.QUANTILES, found["p"][2:]):
        assert sum(v <= value for v in exact) / len(exact) == pytest.approx(share, abs=0.015)
    assert tuple(found[None]) == (None, 1, 7.0, 7.0, 7.0)


def test_rolling_quantiles_end_on_tested_dates(spark):
    rows = [(day(1), "p", "E", 1.0), (day(2), "p", "E", 3.0), (day(5), "q", "E", 9.0)]
    tests = spark.createDataFrame(rows, "test_date date, plan string, status string, down_kbps double")
    found = speed_sketches.rolling_quantiles(speed_sketches.daily_sketches(tests), 4)
    assert {(r.plan, r.last_date, r.tests, r.down_p95) for r in found.collect()} == {
        ("p", day(1), 1, 1.0), ("p", day(2), 2, 3.0), ("p", day(5), 1, 3.0), ("q", day(5), 1, 9.0)
    }


def test_a_beam_that_fails_as_a_whole_is_told_from_chance(spark):
    """Ten sites on beam 4 fail together on the 5th; elsewhere one site fails per day."""
    rows = [(s, day(d), "F" if (d == 5 and s < 10) or s == 10 + d else "E", 4 if s < 10 else -1) for s in range(40) for d in range(1, 21)]
    tests = spark.createDataFrame(rows, "site_id long, test_date date, status string, beam int")
    register = spark.createDataFrame([(s, s, "x" if s >= 10 else None) for s in range(40)], "register_id long, site_id long, state string")
    found = shared_outages.shared_outages(tests, register)
    assert {(r.dimension, r.value, r.test_date, r.sites, r.down) for r in found.where("shared").collect()} == {
        ("beam", "4", day(5), 10, 10), ("fleet", "all", day(5), 40, 11)
    }
    assert found.where("dimension = 'state'").count() == 20


def test_forecasts_shuffle_speeds_once_for_all_half_lives(spark):
    speeds = spark.createDataFrame([(1, 6, day(1), 5.0)], "site_id long, hour int, test_date date, speed double")
    expected = forecast.expected_speeds(speeds, day(9), list(forecast.HALF_LIVES))
    assert expected.count() == 15 * len(forecast.HALF_LIVES)
    shuffles = {line.split("hashpartitioning(")[1].split(", ")[0] for line in plan_of(expected) if "hashpartitioning(" in line}
    assert {s.split("#")[0] for s in shuffles} == {"site_id", "half_life"}
    assert not any("Exchange" in line and "half_life" in line and "site_id" in line for line in plan_of(expected))


def test_half_lives_are_forecast_alike_alone_and_together(spark):
    rows = [(s, h, day(d), 100.0 * s + h * d) for s in (1, 2) for h in (6, 9) for d in (1, 4, 6)] + [(None, 6, day(2), 1.0)]
    speeds = spark.createDataFrame(rows, "site_id long, hour int, test_date date, speed double")
    together = forecast.expected_speeds(speeds, day(7), [3.0, 7.0]).where("half_life = 7").orderBy("site_id", "hour").collect()
    alone = forecast.expected_speeds(speeds, day(7), [7.0]).orderBy("site_id", "hour").collect()
    assert [(r.site_id, r.hour, r.days) for r in alone] == [(s, h, 3 if h in (6, 9) else 0) for s in (1, 2) for h in range(6, 21)]
    assert [r.expected for r in together] == pytest.approx([r.expected for r in alone])


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()
