"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector; the vector of a word is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike get similar
vectors.  Words share a fixed number of rows by hash, which bounds the table however many
words there are.  A document is the mean and spread of its words' vectors.  A network with
one hidden layer turns that into a probability, whose temperature is set on rows that the
network was not fitted to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import cut, in_batches, matching
from trialflow.llm.texts import Spans, Texts, as_texts, mix, runs, slices, span_hashes

ROW_BITS = 13
DIMENSIONS = 32
WINDOW = 2
HIDDEN = 32
TRAINING_DOCUMENTS = 20_000

#: White space separates words; letters and digits, and punctuation, form words of their own.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 0


def _index_vectors() -> np.ndarray:
    """Random vectors of -1, 0 and 1 for each row of the word table, a quarter of them not 0."""
    cells = mix(np.arange(1, (DIMENSIONS << ROW_BITS) + 1, dtype=np.uint64)) >> np.uint64(61)
    return np.select([cells == 0, cells == 1], [1, -1], 0).astype(np.int16).reshape(-1, DIMENSIONS)


_INDEX = _index_vectors()


def _word_rows(column: pa.Array) -> tuple[Texts, Spans, np.ndarray]:
    """The words of each text and the row of the word table that each of them uses."""
    texts = as_texts(column)
    words = runs(texts, _KINDS)
    return texts, words, (span_hashes(texts.data, words.starts, words.ends) >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 << ROW_BITS, DIMENSIONS), np.int64)
    for batch in slices(batches):
        _, words, rows = _word_rows(batch.column("text"))
        if not len(rows):
            continue
        own = _INDEX[rows]
        near = np.zeros_like(own)
        doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        for apart in range(1, WINDOW + 1):
            same = (doc[apart:] == doc[:-apart])[:, None]
            near[apart:] += own[:-apart] * same
            near[:-apart] += own[apart:] * same
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        at = np.flatnonzero(np.diff(rows[order], prepend=-1))
        total[rows[order][at]] += np.add.reduceat(near[order], at, axis=0, dtype=np.int64)
    some = np.flatnonzero(total.any(1))
    yield pa.record_batch([pa.array(some), *map(pa.array, total[some].T)], ["row", *_vector_columns()])


def _vector_columns() -> list[str]:
    return [f"v{i}" for i in range(DIMENSIONS)]


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all rows of the word table, from the neighbours of every word of ``docs``.

    The table has a fixed size (``2**ROW_BITS`` rows), so it can be collected and sent to all tasks.
    """
    columns = _vector_columns()
    sums = docs.select("text").transform(in_batches, _neighbour_sums, "row long, " + ", ".join(f"{c} long" for c in columns))
    rows = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    table = np.zeros((1 << ROW_BITS, DIMENSIONS))
    table[rows["row"]] = rows[columns]
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return table.astype(np.float32)


def _features(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text; zeros without words."""
    _, words, rows = _word_rows(column)
    out = np.zeros((len(column), 2 * DIMENSIONS), np.float32)
    counts = np.diff(words.first)
    some = np.flatnonzero(counts)
    if len(some):
        found = vectors[rows]
        at, n = words.first[:-1][some], counts[some][:, None]
        mean = np.add.reduceat(found, at, axis=0) / n
        square = np.add.reduceat(found * found, at, axis=0) / n
        out[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
    return out


@dataclass
class QualityModel:
    """Word vectors and the fitted network; ``score`` gives probabilities of label 1."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def score(self, column: pa.Array) -> np.ndarray:
        return self.probabilities(_features(column, self.vectors))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2


def fit_network(features: np.ndarray, labels: np.ndarray, epochs: int = 60, seed: int = 7) -> list[np.ndarray]:
    """Weights of a tanh layer and a logistic output, by Adam on the log loss in batches of 128."""
    random = np.random.default_rng(seed)
    width = features.shape[1]
    layers = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        rate = 0.005 * (1 - epoch / epochs) + 1e-4
        for rows in np.array_split(order, max(1, len(order) // 128)):
            x, y = features[rows], labels[rows]
            hidden = np.tanh(x @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -50, 50))) - y) / len(rows)
            back = error[:, None] * layers[2] * (1 - hidden * hidden)
            slopes = [x.T @ back + 1e-5 * layers[0], back.sum(0), hidden.T @ error + 1e-5 * layers[2], error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope * slope
                layers[i] = layers[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that gives the lowest log loss."""
    choices = np.geomspace(0.25, 8, 61)
    losses = [np.mean(np.logaddexp(0, np.where(labels == 1, -logits, logits) / t)) for t in choices]
    return float(choices[int(np.argmin(losses))])


def _feature_rows(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = _features(batch.column("text"), shared.value)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "features": pa.array(list(rows), pa.list_(pa.float32()))
            })

    return run


def drawn(key: str, share: float) -> Column:
    """Whether a row belongs to a fixed draw of about ``share`` of all keys, however small the share."""
    return F.pmod(F.xxhash64(key), F.lit(2**52)) < F.lit(share * 2.0**52)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """A model from the ``quality`` values (0 or 1) that ``labels`` gives for some ``doc_id`` of ``docs``.

    Word vectors come from all of ``docs``.  The network is fitted on about ``most`` labelled
    documents, chosen by a hash of their ids; a tenth of them sets the temperature only.  Rows
    of ``labels`` without id or label are ignored, and of several labels of one document the
    lowest counts.  Without any labelled document every score is 0.5.
    """
    vectors = learn_word_vectors(docs)
    usable = cut(labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = min(1.0, most / max(1, usable.count()))
    chosen = usable.where(drawn("doc_id", share))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    texts = matching(docs.select("doc_id", "text"), chosen, doc_id=docs["doc_id"])
    rows = texts.transform(in_batches, _feature_rows(shared), "doc_id long, features array<float>").join(chosen, "doc_id").toPandas()
    if rows.empty:
        width = 2 * DIMENSIONS
        flat = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())]
        return QualityModel(vectors, np.zeros(width), np.ones(width), flat, 1.0)
    rows = rows.sort_values("doc_id", kind="stable")
    features, truth = np.stack(rows["features"]).astype(np.float64), rows["quality"].to_numpy(np.float64)
    centre, scale = features.mean(0), features.std(0) + 1e-6
    aside = np.arange(len(truth)) % 10 == 9
    layers = fit_network((features[~aside] - centre) / scale, truth[~aside])
    model = QualityModel(vectors, centre, scale, layers, 1.0)
    if aside.any():
        model.temperature = best_temperature(model.logits(features[aside]), truth[aside])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``: how likely each document has label 1, from 0 to 1.

    - Null and empty texts get the score of a document without words.
    - Repeated rows give repeated results; an empty table gives none.
    - Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.score(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").transform(in_batches, run, "doc_id long, score double")
