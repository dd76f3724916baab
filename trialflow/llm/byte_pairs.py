"""Byte-level BPE encoding and decoding with a published rank file.

Encoding looks a piece of text up in two tiers.  A minimal perfect hash over the
vocabulary resolves pieces that are tokens as a whole; it keeps no keys besides the
vocabulary itself, and a candidate is accepted only if its bytes are equal.  Any other
piece is merged pair by pair: its bytes form a linked list, a heap yields the pair of
lowest rank, and each merge touches only its neighbours.  Pieces recur, so a worker process
keeps the packed ids of recent ones, a bounded number.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import in_batches
from trialflow.llm.texts import mix, slices, span_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 200_000
_SLICE_BYTES = 1 << 19

_ID_BITS = 24
_DIRECT = np.uint64(1 << 62)
_SPLIT = regex.compile(SPLIT_PATTERN)
#: The commonest stretches, which are one piece.
_WORD = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02AF]+")
_UNEVEN = re.compile(r" \s|[^\S ] ")


def hash_pieces(pieces: list[bytes]) -> np.ndarray:
    """64-bit hashes of byte strings."""
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    return span_hashes(data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


class PerfectHash:
    """A minimal perfect hash of distinct keys: bucket displacements and a permutation.

    Keys are dealt into buckets of four on average; starting with the largest bucket, each
    gets the first displacement that sends all of its keys to free slots.  Buckets of one
    key name one of the slots left over.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 4)
        self.shifts = np.zeros(self.buckets, np.uint64)
        self.slots = np.full(self.size, -1, np.int64)
        hashes = hash_pieces(keys)
        order = np.argsort(hashes % np.uint64(self.buckets), kind="stable")
        groups = np.split(order, np.cumsum(np.bincount((hashes % np.uint64(self.buckets)).astype(np.int64),
                                                       minlength=self.buckets))[:-1])
        free = np.ones(self.size, bool)
        singles = []
        for bucket in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            members = groups[bucket]
            if len(members) < 2:
                singles += [(bucket, m) for m in members]
                continue
            shift, step = 0, 32
            while True:
                tries = np.arange(shift, shift + step, dtype=np.uint64)
                places = self._place(hashes[members][None, :], tries[:, None])
                fits = np.flatnonzero(free[places].all(1))
                fit = next((i for i in fits if len(set(places[i].tolist())) == len(members)), None)
                if fit is not None:
                    break
                shift, step = shift + step, min(2 * step, 4096)
            self.shifts[bucket] = shift + fit
            free[places[fit]] = False
            self.slots[places[fit]] = members
        for (bucket, member), place in zip(singles, np.flatnonzero(free), strict=True):
            self.shifts[bucket] = _DIRECT + np.uint64(place)
            self.slots[place] = member

    def _place(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix(hashes + shifts * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def positions(self, pieces: list[bytes]) -> np.ndarray:
        """For each piece, the only position among the keys where it can stand."""
        hashes = hash_pieces(pieces)
        shifts = self.shifts[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        direct = shifts >= _DIRECT
        places = self._place(hashes, shifts)
        places[direct] = (shifts[direct] - _DIRECT).astype(np.int64)
        return self.slots[places]


class BytePairs:
    """An encoder and decoder for the ``token rank`` lines of a rank file."""

    def __init__(self, rank_file: bytes):
        lines = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.vocabulary = list(self.ranks)
        self.tokens = pa.array(self.vocabulary, pa.large_binary())
        self.position = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.position[list(self.ranks.values())] = np.arange(len(self.ranks))
        self.table = PerfectHash(self.vocabulary)
        self.bytes = [self.ranks[bytes([byte])] for byte in range(256)]
        self.merges = {
            self.ranks[token[:cut]] << _ID_BITS | self.ranks[token[cut:]]: rank
            for token, rank in self.ranks.items() for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        self.byte_merges = [self.ranks.get(pair.to_bytes(2), -1) for pair in range(1 << 16)]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token itself: merges in order of rank, leftmost first.

        Each byte starts as a part of its own.  ``parts[i]`` is the id of the part that starts at
        byte ``i``, or -1 once it is merged away; ``after`` and ``before`` link the starts.  A heap
        entry holds the rank of a merge and where it starts; it is stale unless the two parts that
        meet there still have that rank.
        """
        rank_of, n = self.merges.get, len(piece)
        bits = n.bit_length()
        mask = (1 << bits) - 1
        parts = list(map(self.bytes.__getitem__, piece))
        after, before = list(range(1, n + 1)), list(range(-1, n))
        first = self.byte_merges
        heap = [rank << bits | i for i, (a, b) in enumerate(pairwise(piece)) if (rank := first[a << 8 | b]) >= 0]
        heapq.heapify(heap)
        pop, push = heapq.heappop, heapq.heappush
        while heap:
            entry = pop(heap)
            left, merged = entry & mask, entry >> bits
            right = after[left]
            if right == n or rank_of(parts[left] << _ID_BITS | parts[right]) != merged:
                continue
            parts[left], parts[right] = merged, -1
            after[left] = end = after[right]
            before[end] = left
            if end < n and (rank := rank_of(merged << _ID_BITS | parts[end])) is not None:
                push(heap, rank << bits | left)
            if (start := before[left]) >= 0 and (rank := rank_of(parts[start] << _ID_BITS | merged)) is not None:
                push(heap, rank << bits | start)
        return [part for part in parts if part >= 0]

    def learn(self, stretches: set[str]) -> None:
        """Adds the ids of stretches of text, each split by the pattern on its own, as packed 32-bit integers.

        Beyond ``KEPT_PIECES`` stretches a new table begins; what recurs moves into it from the
        last one, so frequent stretches stay and rare ones go.
        """
        if len(self.known) > KEPT_PIECES:
            self.known, self.older = {}, self.known
        new = []
        for stretch in stretches - self.known.keys():
            if (ids := self.older.get(stretch)) is None:
                new.append(stretch)
            else:
                self.known[stretch] = ids
        if not new:
            return
        split = [[s.encode()] if _WORD.fullmatch(s) else [p.encode() for p in _SPLIT.findall(s)] for s in new]
        distinct = list({p for pieces in split for p in pieces})
        at = self.table.positions(distinct)
        ids = {
            p: array("i", [self.ranks[p]] if self.vocabulary[i] == p else self.merge(p)).tobytes()
            for p, i in zip(distinct, at.tolist(), strict=True)
        }
        for stretch, pieces in zip(new, split, strict=True):
            self.known[stretch] = ids[pieces[0]] if len(pieces) == 1 else b"".join([ids[p] for p in pieces])

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        cut = [_stretches(text) for text in texts]
        self.learn(set(chain.from_iterable(cut)))
        packed = [b"".join(map(self.known.__getitem__, stretches)) for stretches in cut]
        bounds = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), np.frombuffer(b"".join(packed), np.int32))

    def decode_all(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """The bytes that the ids of each text stand for."""
        tokens = self.tokens.take(pa.array(self.position[ids.values.to_numpy()]))
        _, ends, data = tokens.buffers()
        bounds = np.frombuffer(ends, np.int64)[ids.offsets.to_numpy()]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), data])


def _stretches(text: str) -> list[str]:
    """``text`` cut before each single space between two words; no piece spans such a cut."""
    words = text.split(" ")
    if text[:1].isspace() or text[-1:].isspace() or not all(words) or _UNEVEN.search(text):
        return _SPLIT.findall(text)
    return [words[0], *[" " + word for word in words[1:]]] if text else []


def _encoded(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        for batch in slices(batches, most=_SLICE_BYTES):
            ids = pairs.encode_all([text or "" for text in batch.column("text").to_pylist()])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "ids": ids, "decoded": pairs.decode_all(ids).cast(pa.binary()),
            })

    return run


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded`` (binary, the text's UTF-8 bytes).
    ``rank_file`` is read where the job starts and sent to the tasks.

    - Null and empty texts have no ids and decode to no bytes.
    - Special tokens are ordinary text.
    - Repeated rows, also of one ``doc_id``, give repeated results; an empty table gives none.
    - Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(BytePairs(file.read()))
    return docs.select("doc_id", "text").transform(in_batches, _encoded(shared), "doc_id long, ids array<int>, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids, and SHA-256 digests of the decimal ids and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
