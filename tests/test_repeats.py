"""Rows without an equal are told apart before anything is shuffled whole."""

from pyspark.sql import functions as F

from linkaudit.operators import evaluate, prepare, quality
from linkaudit.operators.repeats import likely_members, split_repeats


def test_only_rows_that_may_have_an_equal_are_compared(spark):
    number = F.col("id")
    value = F.when(number < 40, F.lit(float("nan"))).when(number < 80, F.lit(None)).otherwise(number.cast("double"))
    rows = spark.range(20_000).select(number.alias("seq"), (number % 20).alias("site_id"), value.alias("speed"))
    single, repeated = split_repeats(rows, ["site_id", "speed"])
    compared = {r.seq for r in repeated.collect()}
    assert compared >= set(range(80))
    assert len(compared) < 100
    assert {r.seq for r in single.collect()} == set(range(20_000)) - compared


def test_repeated_deliveries_are_looked_for_among_few_rows(spark, monkeypatch):
    stored, store = [], quality.session.cut_lineage
    monkeypatch.setattr(quality.session, "cut_lineage", lambda df, *name: stored.append(store(df, *name)) or stored[-1])
    value = F.when(F.col("id") < 4, F.lit(7)).otherwise(F.col("id"))
    found = quality.duplicate_rows(spark.range(5_000).select(F.col("id").alias("seq"), value.alias("site_id")))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 7), (2, 0, 7), (3, 0, 7), (7, 0, 7)]
    assert 5 <= stored[0].count() < 50


def test_tests_delivered_once_stay_in_the_task_that_reads_them(spark):
    rows = spark.range(0, 1_000, 1, 4).select(F.col("id").alias("seq"), F.col("id").alias("site_id"), F.lit("1A").alias("phase"))
    kept = prepare.dedup_tests(rows, ["site_id"]).select("seq", F.spark_partition_id().alias("task")).collect()
    assert len(kept) == 1_000
    assert len({(r.seq // 250, r.task) for r in kept}) == 4


def test_few_tests_outside_a_list_are_shuffled_to_meet_it(spark):
    day_type = F.when(F.col("id") % 7 > 0, F.lit("hab")).alias("day_type")
    history = spark.range(20_000).select(day_type, F.col("id").alias("site_id"), F.lit(6).alias("hour"))
    lists = spark.range(0, 100).selectExpr("'hab' day_type", "cast(id as int) site_id", "6L hour")
    listed = {site for site in range(100) if site % 7}
    near = {r.site_id for r in likely_members(history, lists, evaluate.SITE_HOUR).collect()}
    assert near >= listed and len(near) < 150
    matched = evaluate.match_schedule(history, lists.unionByName(lists))
    assert sorted(r.site_id for r in matched.collect()) == sorted(listed)
    assert "_bits" in matched._jdf.queryExecution().optimizedPlan().toString()
