"""Compression of vectors to short codes by product quantization over whole numbers.

Vectors are cut into equal parts, and every part position has a codebook of a few entries.
Rounds of assigning parts to their nearest entries and averaging them fit the codebooks.  All
sums and distances are exact integers, so the result does not depend on partitioning.

Most distances are never computed.  The distance of every part to a few fixed pivots is
stored once.  In each round the entries' distances to the same pivots give, by the triangle
inequality, a lower bound for every part and entry.  Entries are tried in order of that bound
until it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import in_batches, sized, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
#: Larger whole components count as this, so that squared distances fit into 64 bits.
LARGEST = 1 << 26

_BATCH_VECTORS = 8192
_ROUNDING = 1e-6


def whole_components(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """One row of ``width`` whole numbers per vector: ``floor(scale * x)``, ended by zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows = np.zeros((len(vectors), width), np.int32)
    rows[np.arange(width) < lengths[:, None]] = np.clip(scaled, -LARGEST, LARGEST)
    return rows


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between matching rows."""
    apart = a.astype(np.int64) - b
    return (apart * apart).sum(-1)


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the entries, each the farthest from those before it."""
    chosen, nearest = [0], squared(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry, of equally near ones the first, and the squared distance."""
    from_pivots = np.sqrt(squared(entries[:, None], pivots[None]))
    sides = to_pivots[:, None, :].astype(np.float64), from_pivots[None]
    bounds = (np.abs(sides[0] - sides[1]) - _ROUNDING * (sides[0] + sides[1])).max(2).clip(0)
    order = np.argsort(bounds, axis=1, kind="stable")
    index = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    rows = np.arange(len(parts))
    for tried in order.T:
        rows = rows[bounds[rows, tried[rows]] ** 2 * (1 - _ROUNDING) <= best[rows]]
        if not len(rows):
            break
        entry = tried[rows]
        distance = squared(parts[rows], entries[entry])
        nearer = (distance < best[rows]) | (distance == best[rows]) & (entry < index[rows])
        best[rows[nearer]], index[rows[nearer]] = distance[nearer], entry[nearer]
    return index, best


def _prepared(width: int, scale: float, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whole components of each vector and its parts' distances to the pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_components(batch.column("vector"), width, scale)
            parts = rows.reshape(len(rows), len(pivots), 1, -1)
            distances = np.sqrt(squared(parts, pivots[None])).astype(np.float32)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "components": pa.array([row.tobytes() for row in rows], pa.binary()),
                "distances": pa.array([row.tobytes() for row in distances], pa.binary()),
            })

    return run


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a batch of prepared vectors, their entries and squared distances, by part position."""
    n = batch.num_rows
    parts, distances = (
        np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(n, len(codebooks), -1).swapaxes(0, 1)
        for name, kind in (("components", np.int32), ("distances", np.float32))
    )
    found = [nearest_entries(*position) for position in zip(parts, distances, codebooks, pivots, strict=True)]
    return parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def _entry_sums(codebooks: np.ndarray, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the number of parts of each entry and the sums of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, entries, width = codebooks.shape
        totals = np.zeros((positions, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                parts, index, _ = _assigned(batch, codebooks, pivots)
                for total, own, at in zip(totals, parts, index, strict=True):
                    np.add.at(total[:, :-1], at, own)
                    total[:, -1] += np.bincount(at, minlength=entries)
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    return run


def _codes(codebooks: np.ndarray, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, index, distance = _assigned(batch, codebooks, pivots)
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                    "code": pa.array([row.tobytes() for row in index.T.astype(np.uint8)], pa.binary()),
                    "error": distance.sum(0),
                })

    return run


def usable(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def fit_codes(vectors: DataFrame, scale: float) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (``vec_id``, ``label``, ``vector``) as codes, and the codebooks they refer to.

    The codes are rows of ``vec_id``, ``label``, ``code`` (one byte per part, the index of its
    entry) and ``error`` (squared distance between the vector and its entries).  Components
    become ``floor(scale * x)``.  The codebooks, an array by part, entry and component, start as
    the parts of the vectors with the smallest ids.  An entry without parts stays as it is.

    - Vectors that are null or hold null, NaN or infinite components are left out.
    - A vector shorter than the longest, or than a multiple of ``PARTS``, counts as ended by zeros.
    - Repeated rows count each time; null ids come last.  With fewer than ``ENTRIES`` vectors each
      of them is an entry, and without any the result and the codebooks are empty.
    """
    vectors = vectors.where(usable(F.col("vector"))).select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector"))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // PARTS) * PARTS
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()
    starts = whole_components(pa.array([row.vector for row in seeds], pa.list_(pa.float64())), width, scale)
    codebooks = starts.reshape(len(seeds), PARTS, width // PARTS).swapaxes(0, 1).astype(np.int64)
    kept = "vec_id long, label int, "
    if not seeds:
        return vectors.sparkSession.createDataFrame([], kept + "code binary, error long"), codebooks
    pivots = np.stack([far_apart(entries, PIVOTS) for entries in codebooks])
    prepared = vectors.transform(
        in_batches, _prepared(width, scale, pivots), kept + "components binary, distances binary", rows=_BATCH_VECTORS
    )
    prepared = stored(prepared, "vector-parts")
    for _ in range(ROUNDS):
        sums = prepared.transform(in_batches, _entry_sums(codebooks, pivots), "cell long, total long", rows=_BATCH_VECTORS)
        cells = sums.groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toArrow()
        totals = cells["total"].to_numpy().reshape(*codebooks.shape[:2], -1)
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    coded = prepared.transform(in_batches, _codes(codebooks, pivots), kept + "code binary, error long", rows=_BATCH_VECTORS)
    return coded, codebooks


def code_digests(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Codes in hexadecimal with each label's total error and a digest of the codebooks."""
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(sized(labels), F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
