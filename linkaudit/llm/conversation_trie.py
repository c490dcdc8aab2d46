"""The prefix trie of a corpus of conversations: which of them begin alike.

Conversations that share their first turns can share the work of training on
them, so each node of the trie also tells how many words are saved below it.

Turns are replaced by numbers from a dictionary, and conversations are sorted
into ranges of these number sequences.  A ternary search tree holds the
sequences of one range; they are inserted median first, so it stays balanced.
One pass over its nodes, children before parents, adds up members, leaves and
savings.  Only nodes above the first or last sequence of a range can have
members in other ranges too.  These boundary nodes are merged at the end; there
are at most two for each range and turn of its longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkaudit.operators.joins import checked_broadcast
from linkaudit.session import cut_lineage

NONE = hashlib.sha256().hexdigest()
NODE = {
    "key": "binary", "parent": "binary", "boundary": "boolean", "depth": "bigint", "words": "bigint", "conv_id": "bigint",
    "parent_conv_id": "bigint", "n_convs": "bigint", "n_children": "bigint", "n_leaves": "bigint", "saved_tokens": "bigint", "ends": "string",
}
MERGED = {name: kind for name, kind in NODE.items() if name not in ("boundary", "words", "ends")}
FIGURES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def _schema(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


def _batch(rows: Iterable[tuple], fields: dict[str, str]) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, fields.values())], names=list(fields))


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def encode_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, path, words): each conversation as the dictionary numbers of its turns, and the words of each.

    Equal pairs of role and text have one number.  They are told apart by 128
    bits of a SHA-256, so texts are read once and never shuffled.  A turn that a
    large share of all conversations has is left to adaptive skew joins.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat_ws(":", F.char_length(role), role, text).cast("binary")
    rows = turns.select("conv_id", "turn", F.substring(F.unhex(F.sha2(whole, 256)), 1, 16).alias("digest"), word_count(text).alias("words"))
    rows = cut_lineage(rows, "turns")
    numbers = cut_lineage(rows.select("digest").distinct().withColumn("number", F.monotonically_increasing_id()), "turn-numbers")
    turn = F.struct("turn", "digest", "number", "words")
    paths = rows.join(numbers, "digest").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return paths.select("conv_id", F.col("turns.number").alias("path"), F.col("turns.words").alias("words"))


class SearchTree:
    """A ternary search tree of number sequences.  Node 0 is the empty sequence; a node comes after the one it extends."""

    def __init__(self):
        self.turn, self.words, self.parent, self.depth = [None], [0], [None], [0]
        self.low, self.high, self.below = [0], [0], [0]

    def _add(self, turn: int, words: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.words, words), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.low, 0), (self.high, 0), (self.below, 0),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, path: list[int], words: list[int]) -> int:
        """The node at which ``path`` ends."""
        node = 0
        for turn, n in zip(path, words):
            side, at = self.below, node
            while (following := side[at]) and self.turn[following] != turn:
                at = following
                side = self.low if turn < self.turn[at] else self.high
            if not following:
                following = side[at] = self._add(turn, n, node)
            node = following
        return node


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middle of each half, and so on."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def _range_nodes(rows: Iterable[tuple[int, list[int], list[int]]]) -> Iterator[tuple]:
    """The nodes of sorted (conv_id, path, words) rows, as tuples of NODE.

    Nodes on the boundary list the conversations that end there in ``ends``, and
    count neither leaves nor savings of children on the boundary; the other
    nodes are complete, except for ``parent_conv_id`` below the boundary.
    """
    paths, words, ids = [], [], []
    for conv_id, path, sizes in rows:
        if not paths or path != paths[-1]:
            paths.append(path)
            words.append(sizes)
            ids.append([])
        ids[-1].append(conv_id)
    if not paths:
        return
    tree, ends = SearchTree(), {}
    for i in _medians(len(paths)):
        ends[i] = tree.insert(paths[i], words[i])
    size = len(tree.turn)
    members, least, ended = [0] * size, [None] * size, [None] * size
    for i, node in ends.items():
        members[node], least[node], ended[node] = len(ids[i]), ids[i][0], ",".join(map(str, ids[i]))
    keys: list[bytes | None] = [None] * size
    for i in (0, len(paths) - 1):
        node = ends[i]
        while node is not None:
            keys[node], node = b"", tree.parent[node]
    for node in range(size):
        if keys[node] is not None and node:
            keys[node] = hashlib.sha256(keys[tree.parent[node]] + tree.turn[node].to_bytes(8)).digest()[:16]

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        above = tree.parent[node]
        if keys[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.words[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if node:
            members[above] += members[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
    for node in range(size):
        above, boundary = tree.parent[node], keys[node] is not None
        text = ended[node] if boundary else NONE if ended[node] is None else hashlib.sha256(ended[node].encode()).hexdigest()
        yield (
            keys[node], None if above is None else keys[above], boundary, tree.depth[node], tree.words[node], least[node],
            None if above is None else least[above], members[node], children[node], leaves[node], saved[node], text,
        )


def _merge(rows: list[dict]) -> Iterator[tuple]:
    """Boundary nodes, each summed over all ranges, completed from the deepest upwards, as tuples of MERGED."""
    nodes = {row["key"]: row for row in rows}
    for node in sorted(rows, key=lambda row: -row["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        above = nodes.get(node["parent"])
        if above is not None:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
        node["parent_conv_id"] = above and above["conv_id"]
        yield tuple(node[name] for name in MERGED)


def _ends(boundary: DataFrame) -> DataFrame:
    """(end_key, ends_sha256) of the boundary nodes at which conversations end; their lists are streamed in order, not joined."""
    lists = boundary.where(F.col("ends").isNotNull()).select("key", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("first"), "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, last, digest = {"end_key": "binary", "ends_sha256": "string"}, None, None
        for batch in batches:
            for key, ids in zip(batch.column("key"), batch.column("ends")):
                if (key := key.as_py()) == last:
                    digest.update(b",")
                else:
                    if digest:
                        yield _batch([(last, digest.hexdigest())], fields)
                    last, digest = key, hashlib.sha256()
                digest.update(ids.as_buffer())
        if digest:
            yield _batch([(last, digest.hexdigest())], fields)

    return lists.repartition("key").sortWithinPartitions("key", "first").mapInArrow(run, "end_key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns (role and text); the root is
    the empty one.  ``conv_id``, its smallest member, and ``depth`` name a node,
    ``parent_conv_id`` the node above (null for the root).  ``n_convs`` members
    begin with the sequence; ``n_children``; ``n_leaves``, nodes without children
    in its subtree; ``saved_tokens``, the words that its subtree would repeat if
    members were stored one by one; ``ends_sha256``, the digest of the ascending
    ids of members with no further turn.

    Turns are ordered by ``turn``, null first, and those of one number by a hash
    of their content; repeated rows are turns of their own.  Null roles and
    texts are empty.  Rows without a conversation are left out.  ``conversations``
    (conv_id) may add some without turns, which are members of the root alone.
    An empty table has no nodes.  A conversation is one value of numbers, so it
    may have about 100 million turns.
    """
    paths = encode_turns(turns.where(F.col("conv_id").isNotNull()))
    if conversations is not None:
        silent = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct().join(paths, "conv_id", "left_anti")
        none = F.array().cast("array<bigint>")
        paths = paths.unionByName(silent.select("conv_id", none.alias("path"), none.alias("words")))
    paths = cut_lineage(paths, "paths")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for node in _range_nodes(row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words")))):
            held.append(node)
            if len(held) == 10_000:
                yield _batch(held, NODE)
                held = []
        yield _batch(held, NODE)

    # Sorted by conversation too, so that one sequence can fill several ranges.
    ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = cut_lineage(ranges.mapInArrow(build, _schema(NODE)), "nodes")
    boundary = nodes.where("boundary")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    summed = boundary.groupBy("key", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *sums)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _batch(_merge([row for batch in batches for row in batch.to_pylist()]), MERGED)

    merged = cut_lineage(summed.repartition(1).mapInArrow(merge, _schema(MERGED)), "boundary")
    top = merged.join(_ends(boundary), F.col("key") == F.col("end_key"), "left")
    top = top.select(*FIGURES, F.coalesce("ends_sha256", F.lit(NONE)).alias("ends_sha256"))
    above = checked_broadcast(merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("_above")))
    inner = nodes.where("NOT boundary").join(above, "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id")).select(*FIGURES, F.col("ends").alias("ends_sha256"))
    return top.unionByName(inner)
