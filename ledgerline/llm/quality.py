"""A text quality classifier: random-indexing word vectors under a small neural network.

Every word owns a sparse random index vector, derived from its hash.  A word's context vector
is the sum of the index vectors of its neighbours over the whole corpus, so words used alike
get alike vectors, without any training.  A document is the mean and the spread of its words'
vectors, how alike neighbouring words are, and its length.  A two-layer network learns the labels from these, and one temperature, fitted on
labelled documents it was not trained on, makes its outputs probabilities.

Words share ``ROWS`` hashed rows, which bounds the table that tasks add up and later receive.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..tables import read_table
from .wordhash import word_hashes
from .workers import map_batches

ROWS = 1 << 14
SIZE = 32
REACH = 2  # neighbours on either side
INPUTS = 2 * SIZE + 2
SLICE = 256  # documents handled at a time in a task


class Model(NamedTuple):
    """Word vectors and network; ``layers`` is None when there was nothing to learn from."""

    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float] | None
    temperature: float
    base_rate: float


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.slice(at, SLICE)


def _add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The context sums of one task's texts."""
    sums = np.zeros(ROWS * SIZE)
    for batch in _slices(batches):
        hashes, offsets = word_hashes(batch.column(0))
        row = (hashes % np.uint64(ROWS)).astype(np.int64) * SIZE
        doc = np.repeat(np.arange(len(batch)), np.diff(offsets))
        parts = [(hashes >> np.uint64(20 + 12 * k)) for k in range(2)]  # two non-zero places a word
        for step in range(1, REACH + 1):
            near = doc[step:] == doc[:-step]
            for part in parts:
                place = (part % np.uint64(SIZE)).astype(np.int64)
                sign = 1.0 - 2.0 * ((part >> np.uint64(8)) & np.uint64(1)).astype(float)
                for own, other in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                    sums += np.bincount((row[own] + place[other])[near], sign[other][near], ROWS * SIZE)
    table = sums.astype(np.int64).reshape(ROWS, SIZE)
    used = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T)],
                                     ["row", *(f"v{i}" for i in range(SIZE))])


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Context vectors of all words of ``docs``, one row of unit length per hash value."""
    columns = [f"v{i}" for i in range(SIZE)]
    sums = (map_batches(docs.select(text_column), _add_contexts,
                        ", ".join(f"{c} long" for c in ["row", *columns]))
            .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())  # at most ROWS rows
    table = np.zeros((ROWS, SIZE), np.float32)
    table[sums["row"].to_numpy(int)] = sums[columns].to_numpy(float)
    length = np.linalg.norm(table, axis=1, keepdims=True)
    return table / np.maximum(length, 1)


def document_vectors(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """Each text's mean word vector, their spread, the likeness of neighbours, and log length.

    A text without words has zeros.
    """
    hashes, offsets = word_hashes(texts)
    out = np.zeros((len(texts), INPUTS), np.float32)
    counts = np.diff(offsets)
    filled = np.flatnonzero(counts)
    if len(filled):
        own = words[(hashes % np.uint64(ROWS)).astype(np.int64)]
        n = counts[filled, None]
        mean = np.add.reduceat(own, offsets[filled]) / n
        square = np.add.reduceat(own * own, offsets[filled]) / n
        alike = np.append((own[1:] * own[:-1]).sum(axis=1), 0)
        alike[offsets[filled + 1] - 1] = 0  # the next word belongs to another text
        out[filled] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)),
                                 np.add.reduceat(alike, offsets[filled])[:, None] / n, np.log1p(n)])
    return out


def _forward(inputs: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    inner = np.tanh(inputs @ layers[0] + layers[1])
    return inner, inner @ layers[2] + layers[3]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60,
                  rate: float = 0.01, decay: float = 1e-4, seed: int = 5) -> tuple:
    """Weights of a two-layer network, by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, hidden ** -0.5, hidden), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for epoch in range(epochs):
        order = rng.permutation(len(inputs))
        for at in range(0, len(order), 128):
            x, y = inputs[order[at:at + 128]], labels[order[at:at + 128]]
            inner, logit = _forward(x, layers)
            slope = (_probability(logit) - y) / len(x)
            back = np.outer(slope, layers[2]) * (1 - inner ** 2)
            step += 1
            for i, change in enumerate((x.T @ back, back.sum(0), inner.T @ slope, slope.sum())):
                change = change + decay * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * change
                second[i] = 0.999 * second[i] + 0.001 * change ** 2
                layers[i] = layers[i] - rate * (1 - epoch / epochs) * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers[0], layers[1], layers[2], float(layers[3])


def best_temperature(logit: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    choices = np.exp(np.linspace(np.log(0.25), np.log(20), 200))
    loss = [np.mean(np.logaddexp(0, np.where(labels > 0, -1, 1) * logit / t)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> Model:
    """Fit the classifier on ``labels`` (``id_column`` and a 0/1 ``label_column``).

    Word vectors come from all of ``docs``.  The network sees at most ``most_examples`` labelled
    documents, those with the smallest hashed ids.  Labels that are null or contradict each other
    are left out.  Without examples of both labels every score is the share of label 1, or 0.5.
    """
    words = word_vectors(docs, text_column)
    order = F.xxhash64(F.lit(3), id_column)
    known = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
             .groupBy(id_column).agg(F.min(label_column).alias("_label"), F.max(label_column).alias("_most"))
             .where("_label = _most").orderBy(order, id_column).limit(most_examples)
             .select(F.col(id_column).alias("_id"), F.col("_label").cast("int"), F.abs(order % 5).alias("_fold")))
    examples = (docs.join(F.broadcast(known), docs[id_column] == known["_id"])  # at most most_examples rows
                .select(F.col(text_column).alias("text"), "_label", "_fold", F.col("_id").cast("string")))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            vectors = document_vectors(batch.column(0), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), batch.column(3), pa.array(list(vectors), pa.list_(pa.float32()))],
                ["label", "fold", "id", "vector"])

    rows = map_batches(examples, pool, "label int, fold long, id string, vector array<float>").toPandas()
    rows = rows.sort_values("id", kind="stable").drop_duplicates("id")
    target = rows.label.to_numpy(float)
    if len(set(target)) < 2:
        rate = float(target.mean()) if len(target) else 0.5
        return Model(words, np.zeros(INPUTS), np.ones(INPUTS), None, 1.0, rate)
    vectors = np.stack(rows.vector.to_numpy()).astype(float)
    centre, scale = vectors.mean(0), vectors.std(0) + 1e-6
    inputs, held = (vectors - centre) / scale, rows.fold.to_numpy() == 0
    if held.all() or not held.any():
        held = np.arange(len(held)) % 5 == 0
    layers = train_network(inputs[~held], target[~held])
    temperature = best_temperature(_forward(inputs[held], layers)[1], target[held])
    return Model(words, centre, scale, layers, temperature, float(target.mean()))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of label 1 for each text."""
    if model.layers is None:
        return np.full(len(texts), model.base_rate)
    inputs = (document_vectors(texts, model.words) - model.centre) / model.scale
    return _probability(_forward(inputs, model.layers)[1] / model.temperature)


def score_documents(docs: DataFrame, model: Model, text_column: str = "text",
                    score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each text deserves label 1; an earlier column of that
    name is replaced.  Null and empty texts are scored like any text without words."""
    docs = docs.drop(score_column)
    place = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            scores = pa.array(score_texts(batch.column(place), shared.value).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_column])

    return map_batches(docs, score, StructType([*docs.schema.fields, StructField(score_column, DoubleType())]))


def held_out(id_column: str = "doc_id") -> Column:
    """Every third document, by checksum of its id, is kept for measuring the classifier."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_table(docs: DataFrame, sf_dir: str) -> Model:
    """The classifier for ``docs``, learnt from the ``labels`` table without held-out rows."""
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return train(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it was held out of training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return (score_documents(docs, train_on_table(docs, sf_dir))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
