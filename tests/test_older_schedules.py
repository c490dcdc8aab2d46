"""The two older schedules on a small made-up fleet whose quotas, leftovers and excluded sites are known."""

import pytest

from linkaudit.config import BY_PLAN, UNSTRATIFIED
from linkaudit.plans.scheduling import ScheduleBuild

COLUMNS = (
    "seq long, site_id long, hour int, status string, plan string, phase string, beam int, up_limit double, "
    "down_limit double, up_kbps double, down_kbps double, meets_plan string, day_type string"
)
PLANS = {site: "A" if site < 12 else "B" for site in range(20)}
# Their tests fail on working days; site 19 also has none on weekends that ran.
SILENT = {5, 19}
# Measured exactly at the contracted speed.
EXACT = {7}


@pytest.fixture(scope="module")
def fleet(spark):
    rows = []
    for day_type in ("hab", "fds"):
        for site, plan in PLANS.items():
            for hour in (6 + site % 15, 6 + (site + 1) % 15):
                failed = site in SILENT and (day_type == "hab" or site == 19)
                speed = None if failed else 1000.0 if site in EXACT else 1100.0 + site + hour
                met = None if failed else "SI"
                rows.append((len(rows), site, hour, "F" if failed else "E", plan, "1A", -1, 1000.0, 1000.0, speed, speed, met, day_type))
    return spark.createDataFrame(rows, COLUMNS)


def placed(build, cause):
    return {(r.day_type, r.site_id) for r in build.fifth_pass.where(f"cause = '{cause}'").collect()}


def test_by_plan_quotas_and_leftovers(fleet):
    build = ScheduleBuild(fleet, fleet, BY_PLAN)
    # A tenth of the sites, rounded down, and one more: 3 of 20 in all, 2 of 12 and 1 of 8.
    assert build.target.first().target == 3
    assert {r.plan: r.adjusted_quota for r in build.quotas.collect()} == {"A": 2, "B": 1}
    # Only sites without a successful test on that day type are left over.
    assert placed(build, "3.sin_E") == {("hab", 5), ("hab", 19), ("fds", 19)}
    loads = build.fifth_pass.groupBy("day_type", "plan", "hour").count().collect()
    assert all(r["count"] <= {"A": 2, "B": 1}[r.plan] for r in loads)


def test_least_loaded_hour_takes_the_leftover(fleet):
    build = ScheduleBuild(fleet, fleet, BY_PLAN)
    before = {}
    for r in build.first_passes.where("day_type = 'hab' AND plan = 'A'").collect():
        before[r.hour] = before.get(r.hour, 0) + 1
    hour = build.third_pass.where("day_type = 'hab' AND site_id = 5 AND cause = '3.sin_E'").first().hour
    assert hour == min(range(6, 21), key=lambda h: (before.get(h, 0), h))


def test_unstratified_sets_exact_sites_aside(fleet):
    build = ScheduleBuild(fleet, fleet, UNSTRATIFIED)
    assert [r.adjusted_quota for r in build.quotas.collect()] == [3]
    assert placed(build, "1.m_aps") | placed(build, "3.sin_E") == {(d, s) for d in ("hab", "fds") for s in PLANS if s not in EXACT}
    assert placed(build, "3.sin_E") == {("hab", 5), ("hab", 19), ("fds", 19)}
    assert not any(site in EXACT for _, site in placed(build, "4.mc_hora"))
