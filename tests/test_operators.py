"""Hand-worked cases for thresholds, ties and branches of the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkaudit.config import CAUSE_LEFTOVER, CAUSE_REGRET
from linkaudit.operators import allocate, prepare, quotas, repair, scorecard, stats
from linkaudit.functions import dates, speed


def test_adaptive_quantile_picks_by_count(spark):
    groups = {1: list(range(1, 6)), 2: list(range(1, 7)), 3: list(range(1, 11)), 4: list(range(1, 12)),
              5: list(range(1, 6)) + [None], 6: [None]}
    rows = [(g, float(v) if v is not None else None, 1.0) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "site_id long, down_kbps double, up_kbps double").withColumn("hour", F.lit(6))
    got = {r.site_id: r.down_q for r in scorecard.adaptive_quantiles(df, ["site_id", "hour"]).collect()}
    assert got == {1: 3.0, 2: 2.0, 3: pytest.approx(2.8), 4: 2.0, 5: 3.0, 6: None}


def test_flags_and_nearness(spark):
    rows = [(13000.0, 3100.0), (12000.0, 3000.0), (13000.0, 2800.0), (11000.0, 3100.0), (10800.0, 3100.0), (None, 3100.0)]
    df = spark.createDataFrame([(i, 6, d, u) for i, (d, u) in enumerate(rows)],
                               "site_id long, hour int, down_q double, up_q double")
    profile = spark.createDataFrame([(i, "p", 3000.0, 12000.0) for i in range(6)],
                                    "site_id long, plan string, up_limit double, down_limit double")
    out = {r.site_id: (r.meets_plan, r.near) for r in scorecard.score_cells(df, profile).collect()}
    assert out == {0: ("SI", "CUMPLE"), 1: ("SI", "AMBOS"), 2: ("NO", "SUBE"), 3: ("NO", "BAJA"),
                   4: ("NO", "NO"), 5: ("NO", "NO")}


def test_zero_limit_gives_null_ratio(spark):
    df = spark.range(1).select(speed.attainment_ratio(F.lit(5.0), F.lit(0.0)).alias("r"))
    assert df.first().r is None


def test_trailing_window_excludes_last_day(spark):
    days = [dt.date(2024, 1, d) for d in (15, 16, 29, 30)]
    df = spark.createDataFrame([(d,) for d in days], "test_date date")
    last = spark.createDataFrame([(dt.date(2024, 1, 30),)], "last_date date")
    kept = sorted(r.test_date.day for r in prepare.trailing_window(df, last, 14).collect())
    assert kept == [16, 29]


def _recent_with_strata(spark, sizes):
    rows = []
    site = 0
    for i, n in enumerate(sizes):
        for _ in range(n):
            rows.append((site, f"p{i:02d}", "1A"))
            site += 1
    return spark.createDataFrame(rows, "site_id long, plan string, phase string")


def test_quotas_absorb_gap_in_largest_stratum(spark):
    from fractions import Fraction

    recent = _recent_with_strata(spark, [11, 7, 2])
    target = spark.createDataFrame([(6,)], "target long")
    q = quotas.stratum_quotas(recent, target, ["plan", "phase"], Fraction(3, 10), "ceil")
    assert sorted((r.sites, r.adjusted_quota) for r in q.collect()) == [(2, 1), (7, 3), (11, 2)]


def test_quota_below_minimum_fails(spark):
    from fractions import Fraction

    recent = _recent_with_strata(spark, [2] * 8)
    target = spark.createDataFrame([(5,)], "target long")
    q = quotas.stratum_quotas(recent, target, ["plan", "phase"], Fraction(3, 10), "ceil")
    with pytest.raises(Exception, match="below the"):
        q.collect()


def test_exact_fraction_is_not_binary(spark):
    df = spark.createDataFrame([(100,)], "n long").select(
        speed.exact_ceil("n", "0.07").alias("c"), speed.exact_ceil("n", "0.3").alias("t")
    )
    row = df.first()
    assert (row.c, row.t) == (7, 30)


def test_serpentine_hours(spark):
    low = spark.createDataFrame([("hab", i, float(i)) for i in range(31)], "day_type string, site_id long, margin double")
    out = {r.site_id: r.hour for r in allocate.serpentine_low_sites(low, ["day_type"]).collect()}
    assert [out[i] for i in (0, 14, 15, 29, 30)] == [6, 20, 20, 6, 6]


def _options(spark, spec):
    rows = [("hab", site, hour, float(m), 1) for site, opts in spec.items() for hour, m in opts.items()]
    return spark.createDataFrame(rows, "day_type string, site_id long, hour int, margin double, n long")


def test_regret_keeps_site_with_most_to_lose(spark):
    options = _options(spark, {101: {6: 100, 7: 90}, 102: {6: 80, 7: 20}, 103: {8: 50}})
    capacity = spark.createDataFrame([("hab", 1)], "day_type string, capacity long")
    got = {r.site_id: r.hour for r in allocate.assign_by_regret(options, capacity, ["day_type"]).collect()}
    assert got == {101: 7, 102: 6, 103: 8}


def test_site_pushed_out_of_all_hours_becomes_leftover(spark):
    options = _options(spark, {101: {6: 100}, 102: {6: 80}})
    capacity = spark.createDataFrame([("hab", 1)], "day_type string, capacity long")
    assigned = allocate.assign_by_regret(options, capacity, ["day_type"])
    assert {r.site_id: r.hour for r in assigned.collect()} == {102: 6}
    groups = spark.createDataFrame([("hab", 1)], "day_type string, quota long")
    first = allocate.regret_placements(assigned, ["day_type"])
    loads = allocate.hour_loads(allocate.group_hours(groups, ["day_type"]), first, ["day_type"])
    left = spark.createDataFrame([("hab", 101, 0)], "day_type string, site_id long, first_seq long")
    placed = allocate.place_leftovers(left, loads, ["day_type"], "least_loaded", 7).collect()
    assert [(r.site_id, r.hour, r.cause) for r in placed] == [(101, 7, CAUSE_LEFTOVER)]
    assert first.first().cause == CAUSE_REGRET


def test_least_loaded_visits_slots_in_slot_then_hour_order(spark):
    loads = spark.createDataFrame([("hab", 6, 3, 2), ("hab", 7, 3, 0), ("hab", 8, 3, 1)],
                                  "day_type string, hour int, quota long, load long")
    left = spark.createDataFrame([("hab", 200 + i, i) for i in range(4)], "day_type string, site_id long, first_seq long")
    placed = allocate.place_leftovers(left, loads, ["day_type"], "least_loaded", 7).collect()
    assert [r.hour for r in sorted(placed, key=lambda r: r.site_id)] == [7, 7, 8, 6]


def test_leftover_without_room_fails(spark):
    loads = spark.createDataFrame([("hab", 6, 1, 1)], "day_type string, hour int, quota long, load long")
    left = spark.createDataFrame([("hab", 5, 0)], "day_type string, site_id long, first_seq long")
    with pytest.raises(Exception, match="no open slot"):
        allocate.place_leftovers(left, loads, ["day_type"], "least_loaded", 7).collect()


def _cell(spark, causes):
    rows = [("hab", "p", "1A", 6, i, 300 + i, c) for i, c in enumerate(causes)]
    return spark.createDataFrame(rows, "day_type string, plan string, phase string, hour int, slot int, site_id long, cause string")


def test_beam_repair_evicts_spare_slots_and_refills(spark):
    keys = ["day_type", "plan", "phase"]
    schedule = _cell(spark, ["1.m_aps", "2.bajos", "4.mc_hora", "5.mc"])
    beams = spark.createDataFrame([(300 + i, 5) for i in range(4)] + [(900, -1)], "site_id long, beam int")
    pool = spark.createDataFrame([("hab", "p", "1A", 900, 4)], "day_type string, plan string, phase string, site_id long, passes long")
    out = repair.enforce_beam_cap(schedule, beams, pool, keys, 2, 7).collect()
    assert sorted((r.site_id, r.cause) for r in out) == [(300, "1.m_aps"), (301, "2.bajos"), (900, "5.mc")]


def test_beam_repair_never_evicts_other_causes(spark):
    keys = ["day_type", "plan", "phase"]
    schedule = _cell(spark, ["1.m_aps"] * 3)
    beams = spark.createDataFrame([(300 + i, 5) for i in range(3)], "site_id long, beam int")
    pool = spark.createDataFrame([], "day_type string, plan string, phase string, site_id long, passes long")
    assert len(repair.enforce_beam_cap(schedule, beams, pool, keys, 2, 7).collect()) == 3
    over = repair.beam_overload(schedule, beams, 2).collect()
    assert [(r.sites, r.excess) for r in over] == [(3, 1)]


def test_best_margin_sides(spark):
    st = spark.createDataFrame(
        [("hab", 1, 6, -1.0, 2), ("hab", 2, 6, 0.0, 2), ("hab", 3, 6, 1.0, 2), ("hab", 3, 7, None, 5)],
        "day_type string, site_id long, hour int, margin double, n long",
    )
    best = stats.best_hours(st, ["day_type"])
    assert [r.site_id for r in stats.low_sites(best).collect()] == [1]
    assert {r.site_id: r.hour for r in best.collect()}[3] == 6


def test_duplicate_rows_nan_and_null_equal(spark):
    from linkaudit.operators import quality

    rows = [(1, None, float("nan")), (2, None, float("nan")), (3, "a", 1.0), (4, "a", 1.0), (5, "a", 2.0)]
    df = spark.createDataFrame(rows, "seq long, site_id string, x double")
    got = sorted((r.seq, r.first_seq) for r in quality.duplicate_rows(df).collect())
    assert got == [(2, 1), (4, 3)]


def test_duplicate_rows_hot_groups_match_by_broadcast(spark):
    from linkaudit.operators import quality

    # One group of many copies (with NULL and NaN), a small group and a single row.
    rows = [(s, None, float("nan")) for s in (10, 4, 7, 12, 5)] + [(1, "a", 1.0), (3, "a", 1.0), (2, "b", 1.0)]
    df = spark.createDataFrame(rows, "seq long, site_id string, x double")
    got = sorted((r.seq, r.first_seq) for r in quality.duplicate_rows(df, hot_copies=2).collect())
    assert got == [(3, 1), (5, 4), (7, 4), (10, 4), (12, 4)]


def test_dedup_keeps_first_copy_with_its_own_values(spark):
    # Copies of one test that differ outside the key: the lowest seq wins whole,
    # NULL strings survive, and a key holding only one row is kept as it is.
    rows = [
        (7, 1, "x", 10, "phase b"),
        (3, 1, "x", 11, None),
        (9, 1, "x", 12, "phase a"),
        (5, 2, "x", 13, "phase a"),
        (4, 2, None, 14, "phase c"),
        (6, 2, None, 15, "phase a"),
    ]
    df = spark.createDataFrame(rows, "seq long, site_id long, status string, beam int, phase string")
    got = sorted(tuple(r) for r in prepare.dedup_tests(df, ["site_id", "status"]).collect())
    assert got == [(3, 1, "x", 11, None), (4, 2, None, 14, "phase c"), (5, 2, "x", 13, "phase a")]


def test_dedup_falls_back_for_nested_columns(spark):
    rows = [(2, 1, [1, 2], "b"), (1, 1, [3], "a"), (3, 2, None, "c")]
    df = spark.createDataFrame(rows, "seq long, site_id long, tags array<int>, phase string")
    got = sorted((r.seq, r.tags, r.phase) for r in prepare.dedup_tests(df, ["site_id"]).collect())
    assert got == [(1, [3], "a"), (3, None, "c")]


def test_dates_are_read_and_labelled(spark):
    rows = spark.createDataFrame([("02/11/2026",), ("31/02/2026",), (None,)], "d string")
    assert [r[0] for r in rows.select(dates.normalize_date("d", "dd/MM/yyyy")).collect()] == [dt.date(2026, 11, 2), None, None]
    day = spark.createDataFrame([(dt.date(2026, 11, 2),)], "d date")
    assert tuple(day.select(*dates.date_labels("d")).first()) == ("20261102", "2026/11/02", "Monday")
