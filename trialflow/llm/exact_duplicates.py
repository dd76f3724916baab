"""Exact duplicates by content-defined chunk recipes.

Texts are cut into chunks where a rolling hash of the last 16 bytes hits a fixed pattern,
so equal passages give equal chunks wherever they stand.  A text is then described by its
recipe, the ordered list of its chunks' identifiers, and only recipes are grouped and
joined; long texts stay where they are.  An identifier is a digest verified against the
chunk's bytes: all distinct chunks are compared once, and if different bytes share a
digest, the recipes are made anew with digests twice as long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import in_batches, matching, stored
from trialflow.llm.texts import Texts, as_texts, mix, powers, prefix_sums, slices

WINDOW = 16
CHUNK_BITS = 12
DIGEST_BYTES = 16
_ROLL_BYTES = 1 << 20


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the content-defined chunks of one text, about ``2**CHUNK_BITS`` bytes apart."""
    ends = []
    for start in range(0, max(1, len(data) - WINDOW + 1), _ROLL_BYTES):
        part = data[start : start + _ROLL_BYTES + WINDOW - 1]
        if len(part) < WINDOW:
            break
        sums = prefix_sums(part)
        _, down = powers(len(part))
        rolled = mix((sums[WINDOW:] - sums[:-WINDOW]) * down[: len(part) - WINDOW + 1])
        ends.append(np.flatnonzero(rolled >> np.uint64(64 - CHUNK_BITS) == 0) + start + WINDOW)
    found = np.concatenate([*ends, [len(data)]]).astype(np.int64)
    return np.unique(found)


def _chunks(texts: Texts, digest_bytes: int) -> Iterator[list[tuple[bytes, bytes]]]:
    """Digest and bytes of each text's chunks; an empty text is one empty chunk."""
    for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
        whole = texts.data[a:b]
        start, parts = 0, []
        for end in chunk_ends(whole):
            part = whole[start:end].tobytes()
            parts.append((hashlib.blake2b(part, digest_size=digest_bytes).digest(), part))
            start = end
        yield parts


def _recipes(digest_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = as_texts(batch.column("text"))
            spans = zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "text_sha256": pa.array([hashlib.sha256(texts.data[a:b]).hexdigest() for a, b in spans], pa.string()),
                "recipe": pa.array([[d for d, _ in parts] for parts in _chunks(texts, digest_bytes)],
                                   pa.list_(pa.binary())),
            })

    return run


def _contents(digest_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = {p for parts in _chunks(as_texts(batch.column("text")), digest_bytes) for p in parts}
            yield pa.record_batch({
                "digest": pa.array([d for d, _ in parts], pa.binary()),
                "content": pa.array([c for _, c in parts], pa.binary()),
            })

    return run


def _verified(docs: DataFrame, digest_bytes: int) -> bool:
    """Whether every digest stands for one content, comparing the bytes of all distinct chunks."""
    chunks = docs.transform(in_batches, _contents(digest_bytes), "digest binary, content binary").distinct()
    return chunks.groupBy("digest").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """One row per document with the document that stays for its text.

    Returns ``doc_id``, ``keep_id`` (largest doc_id among equal texts), ``group_size`` (rows
    with that text), ``kept`` (whether this document stays) and ``text_sha256``.

    - Texts are equal when their bytes are; a null text counts as empty.
    - Rows that repeat both doc_id and text are one document: each says the same, and
      ``drop_exact_duplicates`` leaves one of them.
    - A row without ``doc_id`` stays only if no equal text has one; ``keep_id`` is then null.
    - An empty table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    recipes = stored(
        docs.transform(in_batches, _recipes(digest_bytes), "doc_id long, text_sha256 string, recipe array<binary>"),
        "exact-duplicate-recipes",
    )
    if not _verified(docs, digest_bytes):
        return exact_duplicates(docs, 2 * digest_bytes)
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they are."""
    decisions = exact_duplicates(docs).groupBy("doc_id", "text_sha256", "kept").count()
    marked = stored(decisions.where("not kept or count > 1"), "exact-duplicate-marks")
    row = {"doc_id": docs["doc_id"], "text_sha256": F.sha2(F.coalesce(docs["text"], F.lit("")), 256)}
    single = matching(docs, marked, "left_anti", **row)
    repeated = matching(docs, marked.where("kept"), **row)
    once = repeated.withColumn("text", F.coalesce("text", F.lit(""))).dropDuplicates(["doc_id", "text"])
    return single.unionByName(once)
