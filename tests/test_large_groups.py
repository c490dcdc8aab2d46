"""Numbering spread over ranges, chunked slot grids, and the comparison of lists."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkaudit.config import PRODUCTION, RAN, UNSTRATIFIED, YES
from linkaudit.operators import evaluate, ranking
from linkaudit.operators.quantiles import exact_percentiles
from linkaudit.plans.backtest import compare_lists
from linkaudit.plans.common import recent, tables
from linkaudit.plans.scheduling import ScheduleBuild


def test_ranges_number_groups_like_a_window(spark):
    group = F.when(F.col("id") % 10 > 3, "hot").when(F.col("id") % 10 > 0, "cold")
    rows = spark.range(5_000).select(group.alias("g"), (F.col("id") * 37 % 101).alias("v"), "id")
    order = [F.col("v").desc(), F.col("id").asc()]
    expected = rows.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    found = ranking.rank_within(rows, ["g"], order, ranges=7)
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    assert ranking.rank_within(rows.where("id < 0"), ["g"], order, ranges=7).count() == 0


def test_count_up_covers_long_and_single_runs(spark, monkeypatch):
    monkeypatch.setattr(ranking, "CHUNK", 4)
    runs = spark.createDataFrame([("a", 0, 10), ("b", 3, 4), ("c", 4, 8)], "k string, low long, top long")
    found = ranking.count_up(runs, F.col("low"), F.col("top"), "i").select("k", "i").collect()
    assert sorted(map(tuple, found)) == [(k, i) for k, low, top in (("a", 0, 10), ("b", 3, 4), ("c", 4, 8)) for i in range(low, top)]


def test_schedule_is_the_same_when_groups_are_sorted_in_ranges(spark, sf001):
    whole, cut = (ScheduleBuild(recent(spark, sf001), tables(spark, sf001).speed_tests, PRODUCTION) for _ in range(2))
    cut.ranges = 3
    assert whole.ranges == 1
    assert sorted(cut.repaired.collect()) == sorted(whole.repaired.collect())


def test_sites_set_aside_are_not_filled_in_again(spark, sf001):
    b = ScheduleBuild(recent(spark, sf001), tables(spark, sf001).speed_tests, UNSTRATIFIED)
    free = ScheduleBuild(b.recent, tables(spark, sf001).speed_tests, UNSTRATIFIED)
    filled = free.fourth_pass.where("cause = '4.mc_hora'").select(*b.keys, "site_id").distinct().collect()[:3]
    assert filled
    b.set_aside = spark.createDataFrame(filled)
    assert b.fourth_pass.join(b.set_aside, [*b.keys, "site_id"], "left_semi").count() == 0


def test_weights_count_like_repeated_rows(spark):
    rows = spark.createDataFrame([("a", 1.0, 3), ("a", 5.0, 1), ("a", 9.0, 2), ("b", None, 2)], "g string, v double, w int")
    repeated = rows.select("g", "v", F.explode(F.array_repeat(F.lit(0), F.col("w"))))
    weighted = exact_percentiles(rows, ["g"], ["v"], [0.05, 0.5, 0.7], weight="w")
    assert sorted(weighted.collect()) == sorted(exact_percentiles(repeated, ["g"], ["v"], [0.05, 0.5, 0.7]).collect())


def test_tests_are_not_sorted_to_meet_a_long_list(spark):
    site = "if(id = 7, null, id) site_id"
    history = spark.range(20).selectExpr("'hab' day_type", site, "6 hour").unionByName(
        spark.range(20).selectExpr("'fds' day_type", site, "6 hour")
    )
    listed = spark.range(0, 1_000_000, 2).unionByName(spark.range(7, 8)).selectExpr("'hab' day_type", site, "6 hour")
    found = evaluate.scenarios(history, {"schedule": listed.unionByName(listed)})
    assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    assert found.where("scenario = 'fleet'").count() == 40
    marked = found.where("scenario = 'schedule'").select("day_type", "site_id").collect()
    assert sorted(map(tuple, marked)) == [("hab", i) for i in range(0, 20, 2)]


def test_lists_are_compared_on_a_small_history(spark):
    # Made up for the test: site 1 is tested at 6 on both day types and drawn twice, site 2 at 7.
    good, bad = (YES,) * 3, ("No",) * 3
    rows = [
        ("hab", 1, 6, RAN, "principal", *good, "P", 12_000.0, 5_000.0),
        ("hab", 1, 6, "failed", "principal", *bad, "P", None, None),
        ("fds", 1, 6, RAN, "principal", *bad, "P", 8_000.0, 3_000.0),
        ("hab", 2, 7, RAN, "other", *good, "P", 11_000.0, 4_500.0),
    ]
    names = "day_type string, site_id long, hour int, status string, source string, meets_plan string, meets_up string"
    hist = spark.createDataFrame(rows, names + ", meets_down string, plan string, down_kbps double, up_kbps double")
    scheduled = spark.createDataFrame([("hab", 1, 6)], "day_type string, site_id long, hour int")
    drawn = spark.createDataFrame([(1, 6), (1, 6), (2, 7)], "site_id long, hour int")
    limits = spark.createDataFrame([("P", 10_000.0, 4_000.0)], "plan string, down_limit double, up_limit double")
    found = {r.scenario: r for r in compare_lists(hist, scheduled, drawn, limits).collect()}
    figures = {
        name: (r.sites, r.tests, r.success_share, r.principal_share, r.plan_pass_share, r.down_hours, r.up_hours, r.hours)
        for name, r in found.items()
    }
    assert figures == {
        "fleet": pytest.approx((2, 4, 3 / 4, 3 / 4, 2 / 3, 1, 1, 2)),
        "schedule": pytest.approx((1, 2, 1 / 2, 1, 1, 1, 1, 1)),
        "random": pytest.approx((2, 7, 5 / 7, 6 / 7, 3 / 5, 1, 1, 2)),
    }
