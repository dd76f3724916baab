"""Near-duplicate documents by min-max hashing over word shingles.

A document is the set of its distinct five-word shingles.  Every permutation of the
shingle hashes contributes two signature values, its minimum and its maximum, so a
signature of 200 values costs 100 hash evaluations per shingle.  Values are banded in
fives: two documents meet in some band with probability ``1 - (1 - J**5)**40``, which
is above 0.9999 at the threshold of 0.75.  Meeting only nominates; every link is
confirmed on the full shingle sets.

Large groups never expand into all their pairs.  Documents with equal sets share one
node.  Each node is first compared with a single pivot, which joins most of a group into
one component; after that only nodes still outside the largest component of a bucket are
compared with the bucket's other members, block against block.  All pairs are examined, but
two blocks report only as many links as it takes to join their components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import in_batches, matching, stored
from trialflow.llm.texts import LOWER_ASCII, Texts, as_texts, mix, runs, slices, span_hashes
from trialflow.operators.graph import connected_components

SHINGLE_WORDS = 5
PERMUTATIONS = 100
BAND_VALUES = 5
THRESHOLD_PERCENT = 75
BLOCK_NODES = 256
BLOCK_SHINGLES = 50_000
BLOCK_ROWS = 50

_WORD_KINDS = np.ones(256, np.uint8)
_WORD_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words has its whole word sequence as the only shingle; one
    without words has none.
    """
    lowered = LOWER_ASCII[texts.data]
    words = runs(Texts(lowered, texts.offsets), _WORD_KINDS)
    hashes = span_hashes(lowered, words.starts, words.ends)
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = mix(shingles * _STEP + hashes[i : i + n])
    found = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            found.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for word in hashes[a:b]:
                whole = mix(whole * _STEP + word)
            found.append(whole)
        else:
            found.append(np.empty(0, np.uint64))
    return found


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bucket keys per non-empty set, from its minima and maxima.

    Bands hold either minima or maxima: in small sets those of one permutation depend on each
    other, which would make a band match less often.
    """
    values = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets[:-1])])
    signature = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for i in range(PERMUTATIONS):
        permuted = values * _FACTORS[i] + _SHIFTS[i]
        signature[:, i] = np.minimum.reduceat(permuted, at)
        signature[:, PERMUTATIONS + i] = np.maximum.reduceat(permuted, at)
    bands = signature.reshape(len(sets), -1, BAND_VALUES)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_VALUES):
        keys = mix(keys * _STEP + bands[:, :, i])
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(as_texts(batch.column("text")))
        filled = [s for s in sets if len(s)]
        keys = iter(band_keys(filled) if filled else ())
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array(
                [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()
            ),
            "bands": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(as_texts(batch.column("text")))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
        })


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("left_set"), batch.column("right_set"), strict=True):
            a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= THRESHOLD_PERCENT * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the components with similar nodes in a left and a right block, none of them twice."""
    for batch in batches:
        links = set()
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            left, right = ([np.frombuffer(m["shingles"], np.uint64) for m in row[side]] for side in ("outer", "inner"))
            sides = [np.array([m["component"] for m in row[side]]) for side in ("outer", "inner")]
            pairs = np.stack([side[i] for side, i in zip(sides, _similar(left, right), strict=True)], axis=1)
            joined: dict[int, int] = {}
            for pair in np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]]), axis=0).tolist():
                low, high = sorted(_root(joined, component) for component in pair)
                if low != high:
                    joined[high] = low
                    links.add((high, low))
        yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _root(joined: dict[int, int], component: int) -> int:
    """The component that ``component`` has been joined to."""
    while component in joined:
        above = joined[component]
        if above in joined:
            joined[component] = joined[above]
        component = above
    return component


def _similar(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets that reach the threshold, by one matrix product."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    marks = []
    for sets in (left, right):
        values = np.concatenate(sets)
        column = np.searchsorted(shared, values)
        known = column < len(shared)
        known[known] = shared[column[known]] == values[known]
        mark = np.zeros((len(sets), len(shared)), np.float32)
        mark[np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known], column[known]] = 1
        marks.append(mark)
    both = (marks[0] @ marks[1].T).astype(np.int64)
    total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    return np.nonzero(100 * both >= THRESHOLD_PERCENT * (total - both))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``(a, b)`` pairs of document ids whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set"))
    return stored(pairs.join(left, "a").join(right, "b").transform(in_batches, _confirm, "a long, b long"), "near-duplicate-links")


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` for nodes joined by the links ``(a, b)``."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("key")).union(links.select("b", "b"))
    return connected_components(nodes, ends)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the component of near copies that it belongs to.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest doc_id
    reachable over links, itself included) and ``kept`` (whether it is that document).

    - Null and empty texts, and texts of white space only, have an empty set and stand alone.
    - Rows that repeat a ``doc_id`` count as one document: they share their links.
    - A row without ``doc_id`` belongs to the component of equal documents, if any; it is
      kept only if there is none, and its ``component_id`` is then null.
    - An empty table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(
        docs.transform(in_batches, _signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        "near-duplicate-signatures",
    )
    nodes = rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    row_nodes = stored(
        rows.drop("bands").join(nodes, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")),
        "near-duplicate-nodes",
    )
    first = row_nodes.where("doc_id = node").select("doc_id").distinct()
    entries = (
        rows.where("bands is not null").join(first, "doc_id")
        .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    )
    entries = stored(entries, "near-duplicate-entries")
    pivots = entries.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
    members = stored(entries.join(pivots.where("pivot < last").drop("last"), "bucket"), "near-duplicate-members")
    stars = members.where("node > pivot").groupBy(F.col("node").alias("a")).agg(F.min("pivot").alias("b"))
    linked_nodes = stored(members.select("node").distinct(), "near-duplicate-linked")
    texts = matching(docs, linked_nodes, node=F.col("doc_id"))
    sets = stored(texts.transform(in_batches, _sets, "doc_id long, shingles binary"), "near-duplicate-sets")

    links = _confirmed(stars, sets)
    links = links.union(_links_across(members.drop("pivot"), _components(linked_nodes, links), sets))
    components = _components(linked_nodes, links)

    return (
        row_nodes.join(components, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _links_across(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between nodes that share a bucket but not yet a component.

    Only buckets with several components matter, and in them only nodes outside the largest.
    Blocks carry the full shingle sets, so every pair they report is a link.
    """
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    placed = stored(members.join(components.join(sizes, "component"), "node"), "near-duplicate-placed")
    split = placed.groupBy("bucket").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"),
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"),
    ).where("low < high")
    placed = (
        placed.join(split, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .join(sets.select(F.col("doc_id").alias("node"), "shingles"), "node")
    )
    member = F.struct("node", "component", "shingles", (F.col("component") != F.col("main")).alias("outside"))
    blocks = stored(placed.groupBy("bucket", "block").agg(F.collect_list(member).alias("inner")), "near-duplicate-blocks")
    outer = blocks.select("bucket", F.filter("inner", lambda m: m["outside"]).alias("outer")).where(F.size("outer") > 0)
    found = (
        outer.join(blocks.select("bucket", "inner"), "bucket").select("outer", "inner")
        .transform(in_batches, _link_blocks, "a long, b long", rows=BLOCK_ROWS)
    )
    return stored(found.distinct(), "near-duplicate-found")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component of near copies, all columns as they are.

    Rows that repeat a ``doc_id`` all stay if one of them does.
    """
    dropped = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return matching(docs, dropped, "left_anti", doc_id=docs["doc_id"])
