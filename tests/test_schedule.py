"""Invariants of the built schedules on the sf0.01 tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkaudit.config import BY_PLAN, PRODUCTION, UNSTRATIFIED
from linkaudit.operators import release
from linkaudit.plans.common import recent, tables
from linkaudit.plans.scheduling import ScheduleBuild


@pytest.fixture(scope="module")
def build(spark, sf001):
    return ScheduleBuild(recent(spark, sf001), tables(spark, sf001).speed_tests, PRODUCTION)


def test_no_site_twice_in_an_hour_of_a_group(build):
    dup = build.fifth_pass.groupBy(*build.keys, "hour", "site_id").count().where("count > 1")
    assert dup.count() == 0


def test_every_site_of_a_group_placed_once_by_the_first_three_passes(build):
    first = build.third_pass.where(F.col("cause").isin("1.m_aps", "2.bajos", "3.sin_E"))
    per_site = first.groupBy(*build.keys, "site_id").count()
    assert per_site.where("count <> 1").count() == 0
    members = build.recent.select(*build.keys, "site_id").distinct().join(build.groups.select(*build.keys), build.keys)
    assert members.join(per_site, [*build.keys, "site_id"], "left_anti").count() == 0


def test_hours_never_exceed_quota_and_slots_are_unique(build):
    loads = build.fifth_pass.groupBy(*build.keys, "hour").agg(
        F.count(F.lit(1)).alias("load"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("top")
    ).join(build.groups, build.keys)
    assert loads.where("load > quota OR slots <> load OR top >= quota").count() == 0


def test_quotas_add_up_to_target(build):
    total = build.quotas.agg(F.sum("adjusted_quota")).first()[0]
    assert total == build.target.first().target


def test_beam_cells_over_cap_keep_no_spare_slot_rows(build):
    attrs = build.attributes
    over = (
        build.repaired.join(attrs.select("site_id", "beam"), "site_id")
        .where("beam <> -1")
        .groupBy("day_type", "hour", "beam")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cause").isin("4.mc_hora", "5.mc")).alias("spare"))
        .where(f"n > {PRODUCTION.beam_cap}")
    )
    assert over.where("spare > 0").count() == 0


def test_schedule_is_enriched_and_health_never_missing(build):
    sched = build.schedule
    assert sched.where(F.col("health").isNull()).count() == 0
    assert set(sched.columns) >= {"day_type", "plan", "phase", "hour", "slot", "site_id", "cause", "beam"}


def test_result_independent_of_partitioning(spark, sf001):
    rec = recent(spark, sf001).repartition(3)
    other = ScheduleBuild(rec, tables(spark, sf001).speed_tests, PRODUCTION).fifth_pass
    base = ScheduleBuild(recent(spark, sf001), tables(spark, sf001).speed_tests, PRODUCTION).fifth_pass
    assert sorted(other.collect()) == sorted(base.collect())


@pytest.mark.parametrize("config", [BY_PLAN, UNSTRATIFIED], ids=["by_plan", "unstratified"])
def test_older_presets_fill_without_repeats(spark, sf001, config):
    b = ScheduleBuild(recent(spark, sf001), tables(spark, sf001).speed_tests, config)
    sched = b.schedule
    assert sched.groupBy("day_type", "hour", "site_id").count().where("count > 1").count() == 0
    assert sched.count() > 0
    assert "stratum" not in sched.columns


def test_release_checks_and_crosstab_agree_with_the_rows(build):
    rows = build.schedule.collect()
    checks = {(r.day_type, r.check_name): r.cases for r in release.release_checks(build.schedule, build.recent).collect()}
    cells = {tuple(r)[:-1]: r["rows"] for r in release.built_crosstab(build.schedule).collect()}
    assert len(checks) == 2 * len(release.CHECKS)
    for day in ("hab", "fds"):
        mine = [r for r in rows if r.day_type == day]
        in_hours = Counter((r.site_id, r.hour) for r in mine)
        lines = Counter((r.site_id, r.plan, r.hour) for r in mine)
        assert checks[day, "rows"] == len(mine) == sum(checks[day, c] for c in release.CAUSES)
        assert checks[day, "sites"] == len({r.site_id for r in mine})
        assert checks[day, "repeated_sites"] == sum(n > 1 for n in in_hours.values())
        assert checks[day, "repeated_rows"] == len(mine) - len(lines)
        assert checks[day, "null_site_id"] == checks[day, "null_plan"] == checks[day, "null_hour"] == 0
        for kind in ("health", "phase"):
            count = Counter((str(r.hour), r[kind]) for r in mine)
            assert cells[day, kind, "Total", "Total"] == len(mine)
            assert all(cells[day, kind, hour, value] == n for (hour, value), n in count.items())


def test_release_checks_find_planted_faults(spark):
    # Made up for the test: site 1 twice in an hour, site 3 not scheduled, a row without plan.
    schedule = spark.createDataFrame(
        [("hab", 1, "p", 6, "1.m_aps"), ("hab", 1, "p", 6, "5.mc"), ("hab", 2, None, 7, "2.bajos")],
        "day_type string, site_id long, plan string, hour int, cause string",
    )
    recent_rows = spark.createDataFrame(
        [("hab", s, "p", "1A") for s in (1, 2, 3, 3)] + [("hab", 4, None, "1A"), ("fds", 1, "p", "1A")],
        "day_type string, site_id long, plan string, phase string",
    )
    found = {(r.day_type, r.check_name): r.cases for r in release.release_checks(schedule, recent_rows).collect()}
    assert [found["hab", c] for c in release.CHECKS] == [3, 2, 1, 1, 1, 0, 1, 0, 1, 1, 0, 0, 1]
    assert [found["fds", c] for c in release.CHECKS] == [0, 0, 1] + [0] * 10


def test_no_python_udf_in_plans(build):
    plan = build.schedule._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_stored_window_is_not_stored_again(spark, sf001, build):
    window = build.recent
    again = ScheduleBuild(window, tables(spark, sf001).speed_tests, PRODUCTION, stored=True)
    assert set(again.recent.inputFiles()) == set(window.inputFiles())
