"""Exact percentiles spread by value agree with Spark's ``percentile``."""

import random

import pytest
from pyspark.sql import functions as F

from linkaudit.operators import evaluate, quantiles
from linkaudit.operators.quantiles import exact_percentiles, small_group_percentiles
from linkaudit.operators.scorecard import adaptive_quantiles
from linkaudit.operators.stats import site_hour_stats

PROBS = [0.0, 0.05, 0.1, 0.2, 0.5, 1.0]


def _rows():
    rng = random.Random(7)
    rows = []
    for g in range(8):
        for _ in range(rng.choice([1, 2, 3, 40, 300])):
            v = rng.choice([round(rng.uniform(0, 100), 1), 5.0, None, float("nan"), 1e6, -3.5])
            w = rng.choice([None, round(rng.gauss(10, 3), 2)])
            rows.append((g, g % 3, v, w))
    rows.append((99, 0, None, None))
    rows.append((98, 0, 7.0, None))
    return rows


def _reference(df):
    qs = F.array(*[F.lit(p) for p in PROBS])
    clean = df.select("g", "h", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("v", "w")])
    return {
        (r.g, r.h): (r.v, r.w)
        for r in clean.groupBy("g", "h").agg(F.percentile("v", qs).alias("v"), F.percentile("w", qs).alias("w")).collect()
    }


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return all(x == pytest.approx(y, rel=1e-12, abs=1e-12) for x, y in zip(a, b))


@pytest.mark.parametrize("final_distinct", [200_000, 3, 1])
def test_matches_percentile_at_every_refinement_depth(spark, final_distinct):
    df = spark.createDataFrame(_rows(), "g int, h int, v double, w double")
    want = _reference(df)
    got = exact_percentiles(df, ["g", "h"], ["v", "w"], PROBS, final_distinct=final_distinct, buckets=4)
    got = {(r.g, r.h): (r.v, r.w) for r in got.collect()}
    for key, (v, w) in want.items():
        gv, gw = got.get(key, (None, None))
        assert _close(v, gv) and _close(w, gw), key


@pytest.mark.parametrize("final_distinct", [200_000, 3])
def test_few_large_groups_agree_with_percentile(spark, final_distinct):
    odd = [(None, 1, v, 0.0) for v in (float("inf"), float("-inf"), -0.004, 0.0, 0.004, 1e300, 12_000.0, 12_000.1)]
    df = spark.createDataFrame([*_rows(), *odd], "g int, h int, v double, w double")
    found = exact_percentiles(df, ["g", "h"], ["v", "w"], PROBS, few_groups=True, final_distinct=final_distinct)
    plain = exact_percentiles(df, ["g", "h"], ["v", "w"], PROBS)
    by_group = {(r.g, r.h): (r.v, r.w) for r in found.collect()}
    if final_distinct == 200_000:
        assert {k: str(v) for k, v in by_group.items()} == {(r.g, r.h): str((r.v, r.w)) for r in plain.collect()}
    for key, (v, w) in _reference(df.where("g is not null")).items():
        assert _close(v, by_group[key][0]) and _close(w, by_group[key][1]), key


def test_few_values_of_large_groups_are_counted_one_by_one(spark, monkeypatch):
    stored, store = [], quantiles.session.cut_lineage
    monkeypatch.setattr(quantiles.session, "cut_lineage", lambda df, *name: stored.append(store(df, *name)) or stored[-1])
    tests = spark.range(20_000).selectExpr("'E' status", "'P' plan", "6 hour", "10000.0D + id down_kbps", "5000.0D + id up_kbps")
    limits = spark.createDataFrame([("P", 11_000.0, 7_000.0)], "plan string, down_limit double, up_limit double")
    row = evaluate.slot_compliance(tests, limits).first()
    assert (row.down_p05, row.up_p05, row.down_ok, row.up_ok) == (pytest.approx(10_999.95), pytest.approx(5_999.95), 0, 0)
    (counted,) = [t for t in stored if "_c" in t.columns]
    assert counted.count() < 1_000


def test_single_column_and_heavy_duplicates(spark):
    rows = [(1, 2.0)] * 500 + [(1, 1.0)] * 3 + [(1, 9.0)] + [(2, 4.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.q for r in exact_percentiles(df, ["g"], ["v"], [0.0, 0.5, 0.999, 1.0], ["q"], final_distinct=1).collect()}
    assert got[1][0] == 1.0 and got[1][1] == 2.0 and got[1][3] == 9.0
    # n = 504: position 503 * 0.999 = 502.497 lies between the last 2.0 and the 9.0.
    assert got[1][2] == pytest.approx(2.0 + 0.497 * 7.0)
    assert got[2] == [4.0, 4.0, 4.0, 4.0]


@pytest.mark.parametrize("most_rows", [200_000, 30, 0])
def test_small_groups_agree_with_percentile_whatever_their_size(spark, most_rows):
    df = spark.createDataFrame([*_rows(), (None, 1, 4.0, 2.0), (None, 1, 5.0, None)], "g int, h int, v double, w double")
    counts = {"rows": F.count(F.lit(1)), "known": F.count("w")}
    found = small_group_percentiles(df, ["g", "h"], ["v", "w"], PROBS, counts, most_rows).collect()
    want, sizes = _reference(df), {(r.g, r.h): (r.rows, r.known) for r in df.groupBy("g", "h").agg(*(c.alias(n) for n, c in counts.items())).collect()}
    assert len(found) == len(want)
    for r in found:
        assert _close(want[r.g, r.h][0], r.v) and _close(want[r.g, r.h][1], r.w), r
        assert sizes[r.g, r.h] == (r.rows, r.known)


def test_site_hours_are_shuffled_once(spark):
    columns = ["'hab' day_type", "id % 50 site_id", "6 hour", "'E' status", "'SI' meets_plan"]
    speeds = [f"cast(id as double) {c}" for c in ("up_kbps", "down_kbps", "up_limit", "down_limit")]
    per_hour = site_hour_stats(spark.range(500).selectExpr(*columns, *speeds), ["day_type"])
    assert {(r.margin, r.n, r.pass_rate) for r in per_hour.collect()} == {(0.0, 10, 1.0)}
    plan = per_hour._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Window" not in plan and "Scan parquet" not in plan


def test_scorecard_speeds_are_shuffled_once(spark):
    tests = spark.range(60).selectExpr("id % 20 site_id", "6 hour", "cast(id as double) down_kbps", "cast(null as double) up_kbps")
    scores = adaptive_quantiles(tests, ["site_id", "hour"])
    assert {(r.down_q - r.site_id, r.up_q, r.tests) for r in scores.collect()} == {(20.0, None, 3)}
    plan = scores._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan and "Scan parquet" not in plan
