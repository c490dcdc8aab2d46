"""SimHash near-duplicates, found through the anchors of a covering code.

A fingerprint has 64 bits.  Its first 46 bits are read as two words of the
binary Golay code of length 23, which is perfect: every word lies within 3
bits of exactly one of 4,096 code words.  A pair of code words is an anchor
(there are 2^24), and the covering radius is 3 in each half.

A fingerprint is at home at its nearest anchor, and is copied to every anchor
within the covering radius plus the threshold.  If two fingerprints differ in
at most ``threshold`` bits, the second is therefore present at the home of the
first, and comparing homes with visitors, anchor by anchor, misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkaudit import session
from linkaudit.llm.components import components

LENGTH, RADIUS = 23, 3
GENERATOR = 0b101011100011  # of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
COMPARED_AT_ONCE = 1 << 22


# Fingerprints


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        shifted = [part[i:] for i in range(min(shingle_words, len(part)))]
        hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in zip(*shifted)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, shingle_words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replace ``text`` by its 64-bit SimHash, a long.

    A-Z are lower-cased, words are runs without ASCII white space, shingles are
    counted as often as they occur.  A text of fewer words than a shingle is
    one shingle; one without words, or null, has the fingerprint 0.
    """
    df = df.drop(*({name} - {text}))
    keep = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType([*keep, T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(text))
            done = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)
            columns = [batch.column(f.name) for f in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(done)], names=schema.names)

    return df.mapInArrow(run, schema)


# Anchors


@lru_cache(maxsize=1)
def _syndromes() -> np.ndarray:
    """The remainder of every 23-bit word modulo the generator: 0 for code words."""
    out = np.arange(1 << LENGTH, dtype=np.int32)
    for bit in range(LENGTH - 1, 10, -1):
        out ^= np.where(out >> bit & 1, GENERATOR << (bit - 11), 0).astype(np.int32)
    return out.astype(np.uint16)


@lru_cache(maxsize=4)
def _steps(threshold: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each excess e up to the threshold, the ways to step from a word to a code word.

    With e = 0 up to 3 bits change, else exactly 3 + e.  Returns (first,
    count, flips): a word of syndrome s has ``flips[first[s] : first[s] + count[s]]``.
    """
    syndromes, out = _syndromes(), []
    for excess in range(threshold + 1):
        weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
        flips = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(LENGTH), w)], dtype=np.int64)
        of = syndromes[flips]
        count = np.bincount(of, minlength=1 << 11)
        out.append((np.cumsum(count) - count, count, flips[np.argsort(of, kind="stable")]))
    return out


def anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, is_home) for all anchors within the covering radius plus ``threshold``."""
    mask = (1 << LENGTH) - 1
    halves = prints & mask, prints >> LENGTH & mask
    syndromes = [_syndromes()[h] for h in halves]
    steps = _steps(threshold)
    rows, found, home = [], [], []
    for e in range(threshold + 1):
        for f in range(threshold + 1 - e):
            (first_a, count_a, flips_a), (first_b, count_b, flips_b) = steps[e], steps[f]
            n_b = count_b[syndromes[1]]
            n = count_a[syndromes[0]] * n_b
            row = np.repeat(np.arange(len(prints)), n)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            a = halves[0][row] ^ flips_a[first_a[syndromes[0][row]] + nth // n_b[row]]
            b = halves[1][row] ^ flips_b[first_b[syndromes[1][row]] + nth % n_b[row]]
            rows.append(row)
            found.append(a << LENGTH | b)
            home.append(np.full(len(row), e + f == 0))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(home)


def _links_at(homes: np.ndarray, visitors: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the homes and visitors of one anchor; when there are many, a forest with the same clusters."""
    left, right = [], []
    step = max(1, COMPARED_AT_ONCE // len(visitors))
    for start in range(0, len(homes), step):
        some = homes[start : start + step]
        near = np.bitwise_count(some[:, None] ^ visitors[None, :]) <= threshold
        h, v = np.nonzero(near)
        left.append(some[h])
        right.append(visitors[v])
    a, b = np.concatenate(left), np.concatenate(right)
    return _forest(a, b) if len(a) > len(visitors) else (a, b)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links that connect the same nodes: one from each node to its component's least."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    return nodes, nodes[root]


def near_fingerprints(prints: DataFrame, threshold: int, name: str = "fingerprint") -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``threshold`` bits of each other.

    Not every pair is listed: within one anchor a cluster of m fingerprints
    gives at most m links, which join the same fingerprints as all pairs do.
    """
    copies = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("print", T.LongType()), T.StructField("home", T.BooleanType())])
    links = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])

    def copy_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            row, anchor, home = anchors(values, threshold)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(values[row]), pa.array(home)], names=copies.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def finish(anchor, value, home):
            a, b = _compare_sorted(anchor, value, home, threshold)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=links.names)

        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if kept:
                rows = [np.concatenate(x) for x in zip(kept, rows)]
            cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last anchor may go on
            if cut:
                yield finish(*(x[:cut] for x in rows))
            kept = [x[cut:] for x in rows]
        if kept:
            yield finish(*kept)

    spread = prints.select(F.col(name)).distinct().mapInArrow(copy_out, copies)
    return spread.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, links)


def _compare_sorted(anchor: np.ndarray, value: np.ndarray, home: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among whole anchors, given in order."""
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    size = np.diff(np.append(first, len(anchor)))
    homes = np.add.reduceat(home.astype(np.int64), first)
    none = np.zeros(0, dtype=np.int64)
    left, right = [none], [none]
    # Anchors with one home, by far the most, are compared all at once.
    group = np.repeat(np.arange(len(first)), size)
    single = homes == 1
    at_home = np.zeros(len(first), dtype=np.int64)
    at_home[group[home]] = value[home]
    rows = np.flatnonzero(single[group] & (size[group] > 1))
    gap = np.bitwise_count(value[rows] ^ at_home[group[rows]])
    near = rows[(gap <= threshold) & (gap > 0)]
    left.append(at_home[group[near]])
    right.append(value[near])
    for g in np.flatnonzero((homes > 1) & (size > 1)).tolist():
        here = slice(first[g], first[g] + size[g])
        a, b = _links_at(value[here][home[here]], value[here], threshold)
        left.append(a[a != b])
        right.append(b[a != b])
    return np.concatenate(left), np.concatenate(right)


def clusters(prints: DataFrame, threshold: int) -> DataFrame:
    """(node, root) of all fingerprints that have a neighbour; give it a stored table, which is read again."""
    return components(near_fingerprints(prints, threshold))


def keep_one(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, threshold: int = 2) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group the row with the smallest key, null last.

    Groups are formed on keys and hashes; whole rows are shuffled once, to meet the list of those that stay.
    """
    row_id = {"_key": F.coalesce(F.col(key), F.lit(0)), "_hash": F.xxhash64(*df.columns)}
    light = df.withColumns(row_id).select(F.struct(F.col(key).isNull().alias("last"), "_key", "_hash").alias("id"), F.col(text).alias("text"))
    prints = session.cut_lineage(fingerprints(light, shingle_words), "fingerprints")
    groups = clusters(prints.select("fingerprint"), threshold)
    # Copies share a fingerprint; one id of each meets the groups.
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    rooted = first.join(groups, first.fingerprint == groups.node, "left").select("id", F.coalesce("root", "fingerprint").alias("root"))
    stay = rooted.groupBy("root").agg(F.min("id").alias("id")).select(F.col("id._key").alias("_key"), F.col("id._hash").alias("_hash"))
    kept = df.withColumns(row_id).join(stay, ["_key", "_hash"], "left_semi")
    # Rows repeated in full share key and hash: the first stays.
    nth = F.row_number().over(Window.partitionBy("_key", "_hash").orderBy("_key"))
    return kept.withColumn("_nth", nth).where("_nth = 1").select(*df.columns)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, threshold: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row: SimHash near-duplicate groups.

    Two texts are linked if their fingerprints differ in at most ``threshold``
    bits (0 to 4); ``component_id`` is the smallest key that links reach.
    Copies of a text share a fingerprint and are handled as one.  Texts without
    words, and null texts, have the fingerprint 0 and are linked like others.
    Repeated rows stay repeated.  Null keys get the smallest key of their
    group, or null if it has none.  An empty table gives an empty table.
    """
    if not 0 <= threshold <= 4:
        raise ValueError("threshold must be between 0 and 4 bits")
    prints = session.cut_lineage(fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle_words), "fingerprints")
    groups = clusters(prints, threshold)
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    rooted = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
