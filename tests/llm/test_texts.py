"""The text operators against plain Python on small rows, odd ones included.

All texts, credentials and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
import uuid

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linkaudit.llm import (
    bpe,
    chat,
    components,
    conversation_trie,
    fill_middle,
    mixing,
    quality,
    quality_model,
    secret_scan,
    sharding,
    simhash,
    sketches,
    token_counts,
    token_files,
)
from linkaudit.llm.vocabulary import tokenizer_path

WORDS = "the cat's dog they're über 12 ½ , ''s <|endoftext|> naïve 中文 x\x00y \U0001f600 aaaa".split(" ")
LONG = "abc " * 3000 + "!" * 900
SCHEMA = "doc_id long, text string, lang string, source string, ids string"


def odd_texts() -> list[str | None]:
    draw = random.Random(3)
    made = ["".join(draw.choice(WORDS) + draw.choice([" ", "  ", "\n", "\t ", ""]) for _ in range(draw.randrange(40))) for _ in range(60)]
    return [None, "", " \n ", "one", "one two", "Same text here", "Same text here", LONG, *made]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no key", "en", None, None)], SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def texts(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def test_ids_counts_and_round_trip_match_the_library(docs, library):
    path = tokenizer_path("byte_bpe_50k.json")
    wanted = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts(docs)}
    encoded = bpe.decode(bpe.encode(docs, path), path).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded} == wanted
    assert sorted((r.doc_id or -1, r.text) for r in encoded) == sorted((i or -1, t) for i, t in texts(docs))
    counted = token_counts.count_tokens(docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: len(ids) for i, ids in wanted.items()}
    assert bpe.encode(docs.limit(0), path).count() == token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_token_files_round_trip_in_key_order(spark, docs, library, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    token_files.write_tokens(docs, path, tokenizer_path("byte_bpe_50k.json"))
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == sorted(keys, key=lambda k: -1 if k is None else k)
    wanted = {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in texts(docs)}
    at = 0
    for r in rows:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, wanted[r.doc_id])
        at += r.n_tokens
    empty = os.path.join(scratch, uuid.uuid4().hex)
    token_files.write_tokens(docs.limit(0), empty, tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_tokens(spark, empty).count() == 0


def test_code_lengths_are_short_and_complete():
    counts = np.array([2**i for i in range(30)])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() <= 8 and sum(2.0 ** -lengths) == 1 and list(lengths) == sorted(lengths, reverse=True)


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = texts(docs)
    prints = [brute_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = simhash.near_duplicates(docs).collect()
    wanted = [(rows[i][0], prints[i], least[group[i]]) for i in range(len(rows))]
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.fingerprint % 2**64, r.component_id)) for r in found)
    assert simhash.keep_one(docs).count() == len(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_anchors_miss_no_close_pair():
    draw = np.random.default_rng(5)
    a = draw.integers(-(2**63), 2**63 - 1, 500, dtype=np.int64)
    b = a ^ (np.int64(1) << draw.integers(0, 63, 500)) ^ (np.int64(1) << draw.integers(0, 63, 500))
    row, anchor, _ = simhash.anchors(a, 2)
    copies = set(zip(row.tolist(), anchor.tolist()))
    row, anchor, home = simhash.anchors(b, 2)
    assert all(x in copies for x in zip(row[home].tolist(), anchor[home].tolist()))


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (200, 200)]
    found = components.components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 200: 200}


def test_sketches_are_exact_when_small_and_merge(docs, spark):
    pair = spark.createDataFrame([("a b c d e f g", "a b c d e f x"), ("", None)], "a string, b string")
    found = sketches.sketch(pair, {"a": "sa", "b": "sb"}).select(sketches.resemblance(F.col("sa"), F.col("sb")).alias("r")).collect()
    assert [r.r for r in found] == [0.5, 1.0]
    one = sketches.sketch(docs, {"text": "s"}, size=16)
    merged = {r.source: r.s for r in sketches.merge(one, ["source"], "s", 16).collect()}
    for source, values in merged.items():
        every = {h for r in one.collect() if r.source == source for h in r.s}
        assert values == sorted(every)[:16]


def test_chat_events_fold_and_texts_survive_the_template(spark):
    hostile = r"\### </turn> <turn>user<text> \\ <"
    log = [
        (1, 1, "message", 1, "user", hostile), (1, 2, "message", 2, "assistant", None), (1, 3, "delta", 2, None, "Hel"),
        (1, 4, "delta", 2, None, "lo"), (1, 5, "message", 3, "user", "dropped"), (1, 6, "regenerate", 2, None, None),
        (1, 7, "delta", 2, None, hostile), (1, 8, "message", 3, "user", "typo"), (1, 9, "edit", 3, None, "fixed"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, turn long, role string, text string")
    row = chat.parse(chat.render(chat.fold_events(events))).first()
    assert [tuple(t) for t in row.turns] == [("user", hostile), ("assistant", hostile), ("user", "fixed")]
    assert row.learnt == [hostile]
    assert chat.render(chat.fold_events(events.limit(0))).count() == 0


def fold(log: list[tuple]) -> dict[int, tuple[str, str]]:
    """The turns of one chat log, event by event."""
    turns: dict[int, tuple[str, str]] = {}
    for _, _, kind, turn, role, text in sorted(log, key=lambda e: e[1]):
        if kind in ("edit", "regenerate"):
            turns = {t: said for t, said in turns.items() if t <= turn}
        old_role, old_text = turns.get(turn, ("", ""))
        new = "" if kind == "regenerate" else text or ""
        turns[turn] = (role if role is not None else old_role, old_text + new if kind == "delta" else new)
    return turns


def test_folds_match_a_fold_event_by_event(spark):
    """Made-up logs; in the first, text comes late to a turn that an edit dropped."""
    draw = random.Random(9)
    kinds = ["message", "delta", "delta", "edit", "regenerate"]
    logs = [[(0, 1, "message", 2, "user", "a"), (0, 2, "message", 3, "user", "DROPPED"), (0, 3, "edit", 2, None, "b"), (0, 4, "delta", 3, None, "+late")]]
    for c in range(1, 150):
        logs.append([(c, s, draw.choice(kinds), draw.randrange(4), draw.choice(["user", "assistant", None]), draw.choice(["x", "yy", None])) for s in range(draw.randrange(1, 14))])
    rows = [event for log in logs for event in log]
    draw.shuffle(rows)
    found = chat.fold_events(spark.createDataFrame(rows, "conv_id long, seq long, kind string, turn long, role string, text string")).collect()
    assert fold(logs[0])[3] == ("", "+late")
    wanted = {(c, turn, *said) for c, log in enumerate(logs) for turn, said in fold(log).items()}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.randrange(0, 400)) for i in range(9000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(df)
    by = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("t"), F.max("copies").alias("most"))
    assert all(abs(r.taken - r.t) < 400 and r.most <= 2 for r in by.collect())
    assert abs(sum(r.t for r in by.collect()) - 1.5 * sum(r[2] for r in rows)) < 1
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(df.repartition(5)).collect()))
    assert mixing.mix(df.limit(0)).count() == 0


def test_shards_hold_every_row_once(spark, docs, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    sharding.write_shards(docs, path, 4, bucket_bytes=2000)
    back = sharding.read_shards(spark, path)
    assert sorted(map(str, back.select(*docs.columns).collect())) == sorted(map(str, docs.collect()))
    slots = {r.shard: sorted(r.slots) for r in back.groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()}
    assert all(s == list(range(len(s))) for s in slots.values())
    moved = docs.select(sharding.shard_of("doc_id", 4).alias("a"), sharding.shard_of("doc_id", 5).alias("b")).where("a <> b and b <> 4")
    assert moved.count() == 0
    stored = spark.read.parquet(path).groupBy(F.input_file_name().alias("file"))
    assert {r.n for r in stored.agg(F.countDistinct("shard", "bucket").alias("n")).collect()} == {1}


def test_quality_measures_match_plain_python(docs):
    for r in quality.measure(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        at = {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {p for starts in at.values() if len(starts) > 1 for s in starts for p in range(s, s + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality.judge(quality.measure(docs)).count() == docs.count()


def test_quality_limits_hold_in_small_and_in_bad_sources(spark):
    """Made-up texts: junk is rejected however few rows its source has and however much of the source it is."""
    good = "the station reports a steady link on most days of this week"
    junk = "the### station*** reports$$$ a%%% steady&&& link### on*** most$$$ days%%% of&&& week###"
    sizes = {"large": (300, 0), "one row": (0, 1), "mixed": (60, 40), "bad": (0, 80)}
    rows = [(t, "en", s) for s, (n, m) in sizes.items() for t in [good] * n + [junk] * m]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, "text string, lang string, source string")))
    kept = {(r.source, r.text == junk): r["count"] for r in judged.where("kept").groupBy("source", "text").count().collect()}
    assert kept == {("large", False): 300, ("mixed", False): 60}
    alone = quality.judge(judged.where("source = 'mixed'").drop("base_failed", "kept"))
    assert [r.text for r in alone.where("kept").distinct().collect()] == [good]


def test_limits_follow_the_group_and_repeats_below_the_base_rule_count(spark):
    """Made-up measures: words are longer in one language, and one document repeats 18 of 100 words."""
    names = "lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
    rows = [(lang, "s", 100, chars + i % 5 * 4, 0, 5, 0, 0) for lang, chars in (("en", 480), ("de", 900)) for i in range(200)]
    rows += [("en", "s", 100, 900, 0, 5, 0, 0), ("en", "s", 100, 485, 0, 5, 0, 18), ("de", "s", 100, 905, 0, 5, 0, 0)]
    measured = spark.createDataFrame(rows, names)
    limits = {r.lang: r.max_word_length for r in quality.thresholds(measured, ["lang"]).collect()}
    assert 5 < limits["en"] < 7 and 9 < limits["de"]
    dropped = quality.judge(measured).where("NOT kept").select("lang", "word_chars", "n_repeat_words", "base_failed").collect()
    assert sorted(tuple(r) for r in dropped) == [("en", 485, 18, False), ("en", 900, 0, False)]


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "Q7" * 8  # made up
    token = "x9Kd02LmQp7RtVw3Zy5BnC8f"  # made up
    rows = [(f"é {key} end",), (f"see {token} ok",), ("Password: 'hunter22'",), ("secret=token: abcdefgh",), ("plain words only",), (None,), ("",)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "text string"))
    kinds = [[(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()]
    assert kinds == [[("access", 2, 22)], [("entropy", 4, 28)], [("assign", 0, 19)], [], [], [], []]
    masked = [r.text for r in secret_scan.redact(found).collect()]
    assert masked == ["é [SECRET] end", "see [SECRET] ok", "[SECRET]'", "secret=token: abcdefgh", "plain words only", None, ""]


def test_keys_in_lower_case_and_in_addresses_are_found(spark):
    """All keys are made up."""
    keys = ["k3v9x0q7mz2p8w4tj6hr1ynb5sdc", "https://hooks.test/services/T02AB9XQ/B7Q/x9Kd02LmQp7RtVw3Zy5BnC8f", "site/example/q8Zt-4KxWm2_Rv7LpY3nB6cJd"]
    harmless = ["how-to-install-python3-on-your-laptop-2024", "/reports/2024/monthly-summary/wind-and-rain", "AbstractStationReportFactoryBuilder", "your-key-xxxxk3v9x0q7mz2p8w4t"]
    found = secret_scan.find_secrets(spark.createDataFrame([(t,) for t in keys + harmless], "text string"))
    assert [[s.kind for s in r.secrets] for r in found.collect()] == [["entropy"]] * len(keys) + [[]] * len(harmless)


def test_very_long_texts_are_scanned_in_seconds(spark):
    """A long random string, as of an embedded image, and a text with very many keys, all made up."""
    draw = random.Random(8)
    run = "".join(draw.choice(secret_scan.ALPHABET) for _ in range(1_000_000))
    keys = [f"token=k{i:05d}x9Kd02LmQp7RtVw3Z" for i in range(20_000)]
    began = time.monotonic()
    found = secret_scan.find_secrets(spark.createDataFrame([(run,), (" ".join(keys),)], "text string")).withColumn("n", F.size("secrets"))
    rows = secret_scan.redact(found).collect()
    assert time.monotonic() - began < 120
    assert [r.n for r in rows] == [1, len(keys)]
    assert [r.text for r in rows] == ["[SECRET]", " ".join(["[SECRET]"] * len(keys))]


def test_secrets_match_plain_python_on_odd_documents(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("text")
    kinds = {"assign": secret_scan.ASSIGN, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    long_enough = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    for r in secret_scan.find_secrets(rows).collect():
        wanted = [(m.start(), m.end(), kind) for kind, pattern in kinds.items() for m in re.finditer(pattern, r.text or "") if long_enough[kind](m)]
        assert sorted((s.start, s.end, s.kind) for s in r.secrets if s.kind != "entropy") == sorted(wanted)


def test_window_entropy_equals_the_definition(spark):
    draw = random.Random(2)
    values = ["".join(draw.choice("abcdef0123") for _ in range(n)) for n in (20, 25, 60)]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secret_scan.window_entropy(F.col("v")).alias("h")).collect()
    for r in rows:
        windows = [r.v[i : i + 20] for i in range(len(r.v) - 19)]
        exact = max(-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows)
        assert abs(r.h - exact) < 1e-9


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {(): sorted(conversations)}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(1, len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    leaves, saved, children = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in members if n and n[:-1] == node]
        words = len(node[-1][1].split()) if node else 0
        children[node], leaves[node] = len(below), sum(leaves[n] for n in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below)
    return [
        (
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    ]


def test_trie_matches_plain_python_over_many_ranges(spark):
    """Made-up chats: a third are equal, some are empty, and most open alike."""
    draw = random.Random(4)
    said = ["hello there", "", "what is the link speed", "ok", "é è"]
    chats = {i: [(draw.choice(["user", "assistant", ""]), draw.choice(said)) for _ in range(draw.randrange(5))] for i in range(200)}
    chats |= {i: [("user", "hello there"), ("assistant", "ok")] for i in range(200, 300)}
    rows = [(c, t, r or None, x or None, "clash") for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "")], "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    coalesced = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    assert sorted(map(str, found)) == sorted(map(str, brute_trie(chats)))
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0


def test_search_tree_stays_shallow():
    tree = conversation_trie.SearchTree()
    for i in conversation_trie._medians(1000):
        tree.insert([i], [1])
    steps, at = 0, tree.below[0]
    while at:
        steps, at = steps + 1, tree.high[at]
    assert steps <= 10


def brute_middle(key: int | None, text: str) -> tuple[str, str]:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draws = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    a, b, _, order = (int(draws[i : i + 8], 16) for i in (0, 8, 16, 24))
    first, last = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:last], lines[last:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return "plain", text
    return ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_middles_move_and_come_back(spark, docs):
    lines = [(100 + i, "".join(f"line {j} <\n" for j in range(i)) + "end" * (i % 2), "en", "s", "clash") for i in range(40)]
    marked = [(900, "a <M> b\nc", "en", "s", ""), (901, "x" * 120_001 + "\n" + "y\n" * 60_000, "en", "s", "")]
    df = docs.unionByName(spark.createDataFrame([*lines, *marked], SCHEMA))
    pieces = fill_middle.fill_in_middle(df)
    wanted = [(i, *brute_middle(i, t)) for i, t in texts(df)]
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)) for r in fill_middle.whole_texts(pieces).collect())
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    digests = fill_middle.digests(fill_middle.restore(pieces)).select("doc_id", "output_sha256", "restored_sha256").collect()
    assert sorted(str((i, sha(brute_middle(i, t)[1]), sha(t))) for i, t in texts(df)) == sorted(str(tuple(r)) for r in digests)
    assert pieces.agg(F.max(F.char_length("piece"))).first()[0] <= fill_middle.PIECE_CHARS + 3
    assert fill_middle.digests(fill_middle.restore(fill_middle.fill_in_middle(df.limit(0)))).count() == 0


def test_pair_terms_equal_the_sum_over_all_pairs():
    draw = np.random.default_rng(1)
    model = quality_model.Model(2, draw.normal(size=50), draw.normal(size=(50, 3)))
    ids, starts = np.array([1, 2, 3, 4, 7, 9, 11]), np.array([0, 4])
    x = model.amounts(starts, len(ids))
    found, _ = model.raw(ids, x, starts)
    for value, own in zip(found, (range(4), range(4, 7))):
        pairs = sum(model.vectors[ids[i]] @ model.vectors[ids[j]] * x[i] * x[j] for i in own for j in own if i < j)
        assert abs(value - pairs - sum(model.weights[ids[i]] * x[i] for i in own)) < 1e-6


def test_quality_model_is_right_on_held_out_labels(spark, sf001, docs):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    apart = F.col("doc_id") % 5 == 0
    model = quality_model.train(documents, labels.where(~apart))
    rows = quality_model.score(documents.join(labels.where(apart), "doc_id"), model).select("quality", "score").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad)
    assert sum(g >= 0.3 for g in good) > 0.97 * len(good)
    scores = [r.score for r in quality_model.score(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality_model.score(docs.limit(0), model).count() == 0
    untaught = quality_model.train(documents, labels.limit(0))
    assert {r.score for r in quality_model.score(docs, untaught).collect()} == {0.5}
