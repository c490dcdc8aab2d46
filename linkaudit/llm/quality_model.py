"""Quality classifier: a factorisation machine over words, structure and metadata.

A document is a set of features: hashed words, and classes of measures such as
the share of signs or of repeated lines.  Each feature has a weight and a short
vector; every two features of a document add the product of their vectors, so
a sign can count for more beside some words than beside others.  The sum over
all pairs is half of (the square of the sum less the sum of the squares), which
takes time linear in the number of features.

Features are made by built-in functions.  The model is trained in one task on a
bounded number of labelled documents; all documents are scored where they are.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS = 1 << 16
STRUCTURE = ("length", "word length", "distinct words", "doubled words", "repeated lines", "capitals", "digits", "stops", "signs")
CLASSES = 16
FACTORS = 8
# A model is trained on this many labelled documents at most.
TRAINING_ROWS = 10_000
EPOCHS = 5
# Few documents are gone through more often.
LEAST_STEPS = 300
BATCH = 100
RATE = 0.2
DECAY = 1e-4
ROWS_AT_ONCE = 500


def _measures(text: Column, words: Column, distinct: Column, lines: Column) -> list[Column]:
    """The measures of STRUCTURE, each from 0 to 1; ``words`` and ``distinct`` are hashed."""
    chars, n = F.greatest(F.char_length(text), F.lit(1)), F.size(words)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return [
        F.least(F.log2(chars) / 25, F.lit(1.0)),
        F.least(chars / n / 40, F.lit(1.0)),
        F.size(distinct) / n,
        F.size(F.filter(words, lambda word, i: (i > 0) & (word == F.get(words, i - 1)))) / n,
        1 - F.size(F.array_distinct(lines)) / F.size(lines),
        share(r"\p{Lu}"),
        share(r"\p{N}"),
        share(r"[.,;:!?]"),
        share(r"[^\p{L}\p{M}\p{N}\s.,;:!?'\"()-]"),
    ]


def features(df: DataFrame, text: str = "text", metadata: Sequence[str] = (), name: str = "features") -> DataFrame:
    """Add ``name``, the feature numbers of each document.

    One for each measure and each column of ``metadata`` comes first, then the
    distinct words, lower-cased and hashed.  A null text counts as empty, null
    metadata as a value of its own.  Repeated rows stay; a column called
    ``name`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    hashed = lambda value: F.pmod(F.xxhash64(value), F.lit(WORDS)).cast("int")
    words = F.transform(F.split(F.lower(whole), r"\s+"), hashed)
    split = df.withColumns({"_words": words, "_lines": F.split(whole, "\n")}).withColumn("_distinct", F.array_distinct("_words"))
    # Small shares differ most, so the classes are those of the square root.
    classes = [
        (F.floor(F.sqrt(measure) * (CLASSES - 1)) + (WORDS + i * CLASSES)).cast("int")
        for i, measure in enumerate(_measures(whole, *map(F.col, ("_words", "_distinct", "_lines"))))
    ]
    known = [hashed(F.concat(F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit("")))) for column in metadata]
    return split.withColumn(name, F.concat(F.array(*classes, *known), "_distinct")).drop("_words", "_lines", "_distinct")


@dataclass(frozen=True)
class Model:
    """Weights and vectors of all features.  The first ``single`` features of a document are no words."""

    single: int
    weights: np.ndarray
    vectors: np.ndarray

    def amounts(self, starts: np.ndarray, total: int) -> np.ndarray:
        """How much each feature counts: 1, and all words of a document as much as one feature."""
        sizes = np.diff(np.append(starts, total))
        nth = np.arange(total) - np.repeat(starts, sizes)
        word = 1 / np.maximum(sizes - self.single, 1)
        return np.where(nth < self.single, 1.0, np.repeat(word, sizes)).astype(np.float32)

    def raw(self, ids: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each document before the logistic function, and the sum of its vectors."""
        weighted = self.vectors[ids] * x[:, None]
        total = np.add.reduceat(weighted, starts)
        pairs = (total**2 - np.add.reduceat(weighted**2, starts)).sum(axis=1) / 2
        return np.add.reduceat(self.weights[ids] * x, starts) + pairs, total

    def score(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The chance that a document has label 1; ``starts`` tells where its features begin in ``ids``."""
        raw, _ = self.raw(ids, self.amounts(starts, len(ids)), starts)
        return 1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, single: int, seed: int = 5) -> Model:
    """A model of the features ``rows`` and their ``labels``, 0 or 1 (AdaGrad on the logistic loss).

    Both labels weigh the same, however rare one is.  Without rows every score is one half.
    """
    draw = np.random.default_rng(seed)
    size = WORDS + len(STRUCTURE) * CLASSES
    share = np.array([np.mean(labels == 0), np.mean(labels == 1)]) if rows else np.ones(2)
    weight = (0.5 / np.maximum(share, 1e-3))[labels.astype(np.int64)].astype(np.float32)
    weights = np.zeros(size, dtype=np.float32)
    vectors = draw.normal(0, 0.05, (size, FACTORS)).astype(np.float32)
    if not rows:
        vectors[:] = 0
    model = Model(single, weights, vectors)
    # One table for both: the weight of a feature stands in front of its vector.
    seen = np.full((size, FACTORS + 1), 1e-2, dtype=np.float32)
    for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // max(1, len(rows)))):
        order = draw.permutation(len(rows))
        for chosen in (order[i : i + BATCH] for i in range(0, len(rows), BATCH)):
            ids = np.concatenate([rows[i] for i in chosen])
            sizes = np.array([len(rows[i]) for i in chosen])
            starts = np.cumsum(sizes) - sizes
            x = model.amounts(starts, len(ids))
            raw, total = model.raw(ids, x, starts)
            wrong = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]
            error = np.repeat(wrong * weight[chosen] / len(chosen), sizes)
            slope = np.empty((len(ids), FACTORS + 1), dtype=np.float32)
            slope[:, 0] = error * x
            slope[:, 1:] = slope[:, :1] * (np.repeat(total, sizes, axis=0) - vectors[ids] * x[:, None])
            by_id = np.argsort(ids, kind="stable")
            first = np.flatnonzero(np.diff(ids[by_id], prepend=-1))
            found, step = ids[by_id][first], np.add.reduceat(slope[by_id], first)
            step[:, 0] += DECAY * weights[found]
            step[:, 1:] += DECAY * vectors[found]
            seen[found] += step**2
            step *= RATE / np.sqrt(seen[found])
            weights[found] -= step[:, 0]
            vectors[found] -= step[:, 1:]
    return model


def train(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    metadata: Sequence[str] = (),
    most: int = TRAINING_ROWS,
) -> Model:
    """Train on the documents whose key has a label in ``labels``, 0 or 1; ``most`` labels are used, drawn by a hash of their keys.

    Null labels and keys are left out; a key with several labels counts with
    each.  The labels drawn are broadcast, so documents are not shuffled, and
    one task trains on the features of those that match.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("float").alias("_label")).distinct()
    drawn = known.orderBy(F.xxhash64(key), key, "_label").limit(most)
    rows = features(documents.select(key, text, *metadata).join(F.broadcast(drawn), key), text, metadata)
    together = rows.select(F.xxhash64(key).alias("order"), "_label", "features").repartition(1).sortWithinPartitions("order", "_label", "features")
    single = len(STRUCTURE) + len(metadata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, answers = [], [np.zeros(0, dtype=np.float32)]
        for batch in batches:
            found += [row.values.to_numpy() for row in batch.column("features")]
            answers.append(batch.column("_label").to_numpy())
        model = fit(found, np.concatenate(answers), single)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    trained = together.mapInArrow(run, "model binary").first()
    return pickle.loads(trained["model"]) if trained else fit([], np.zeros(0), single)


def score(df: DataFrame, model: Model, text: str = "text", metadata: Sequence[str] = (), name: str = "score") -> DataFrame:
    """Replace ``text`` by ``name``, the chance of label 1 from 0 to 1, empty and null texts included.

    ``metadata`` are the columns the model was trained with.  Repeated rows and
    other columns stay (one called ``name`` is replaced); an empty table gives an
    empty table.
    """
    keep = [f for f in df.schema.fields if f.name not in (text, name)]
    schema = T.StructType([*keep, T.StructField(name, T.DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(model)
    rows = features(df, text, metadata, "_features").select(*(f"`{f.name}`" for f in keep), "_features")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, ROWS_AT_ONCE) for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
                lists = batch.column("_features")
                ends = lists.offsets.to_numpy()
                ids = lists.values.to_numpy()[ends[0] : ends[-1]]
                done = shared.value.score(ids, ends[:-1] - ends[0])
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in keep), pa.array(done)], names=schema.names)

    return rows.mapInArrow(run, schema)
