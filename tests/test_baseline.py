"""The random comparison list and the random draw of leftovers, against plain Python."""

import hashlib

import pytest

from linkaudit.operators import allocate, baseline

SEED = 7


def digest(*parts) -> str:
    return hashlib.md5("|".join(map(str, (SEED, *parts))).encode()).hexdigest()


@pytest.fixture(scope="module")
def drawn(spark):
    tests = spark.createDataFrame([(s,) for s in range(100, 140) for _ in range(s % 3 + 1)], "site_id long")
    size = spark.createDataFrame([(12,)], "size long")
    return tests, size, baseline.random_baseline(tests, size, SEED).collect()


def test_every_site_has_one_hour_and_all_slots_are_filled(drawn):
    _, _, rows = drawn
    assert sorted(r.site_id for r in rows if r.draw == "cover") == list(range(100, 140))
    assert sorted((r.hour, r.slot) for r in rows) == [(h, s) for h in range(6, 21) for s in range(12)]
    assert {r.site_id for r in rows} == set(range(100, 140))


def test_list_follows_from_the_seed_alone(drawn):
    tests, size, rows = drawn
    sites = sorted(range(100, 140), key=lambda s: digest("site", s))
    slots = sorted(((h, s) for h in range(6, 21) for s in range(12)), key=lambda x: digest("slot", *x))
    wanted = [(*slot, site, "cover") for slot, site in zip(slots, sites)]
    wanted += [(*slot, sites[int(digest("draw", *slot)[:15], 16) % 40], "top_up") for slot in slots[40:]]
    assert sorted(tuple(r) for r in rows) == sorted(wanted)
    again = baseline.random_baseline(tests.repartition(5), size, SEED).collect()
    assert sorted(again) == sorted(rows)
    assert sorted(baseline.random_baseline(tests, size, SEED + 1).collect()) != sorted(rows)


def test_random_leftovers_take_open_slots_in_hash_order(spark):
    loads = spark.createDataFrame([("hab", 6, 3, 1), ("hab", 7, 3, 3), ("hab", 8, 3, 0)], "day_type string, hour int, quota long, load long")
    left = spark.createDataFrame([("hab", 500 - i, i) for i in range(4)], "day_type string, site_id long, first_seq long")
    rows = allocate.place_leftovers(left, loads, ["day_type"], "random", SEED).collect()
    free = sorted([(6, 1), (6, 2), (8, 0), (8, 1), (8, 2)], key=lambda x: digest("hab", *x))
    assert [(r.hour, r.slot) for r in sorted(rows, key=lambda r: -r.site_id)] == free[:4]


def test_overflow_lists_hours_wanted_by_too_many(spark):
    best = {1: 6, 2: 6, 3: 6, 4: 7, 5: 8, 6: 8}
    rows = [("hab", s, h, 5.0, 3) for s, h in best.items()] + [("hab", s, 9, 1.0, 3) for s in best] + [("fds", 1, 6, 0.0, 1)]
    options = spark.createDataFrame(rows, "day_type string, site_id long, hour int, margin double, n long")
    capacity = spark.createDataFrame([("hab", 1), ("fds", 1)], "day_type string, capacity long")
    found = allocate.hour_overflow(options, capacity, ["day_type"]).select("day_type", "hour", "demand", "capacity", "excess")
    assert sorted(tuple(r) for r in found.collect()) == [("hab", 6, 3, 1, 2), ("hab", 8, 2, 1, 1)]


def test_history_is_not_read_again_when_the_list_is_used(spark, drawn):
    tests, size, _ = drawn
    plan = baseline.random_baseline(tests, size, SEED)._jdf.queryExecution().sparkPlan().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan
