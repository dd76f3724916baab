"""Licence notices in documents, also misspelt ones.

Texts are reduced to lower-case words with single spaces between them.  A phrase with
``k`` permitted edits is split into ``k + 1`` pieces: at least one of them must stand
unchanged in any match, so plain searches for the pieces find every place worth looking
at.  Only there does a bounded-error pattern decide, and it tells where the notice starts
and how many edits it took.  A short first word must stand as it is: "emit license" and "it
license" are no misspelt notices of the MIT license.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import in_batches
from trialflow.llm.texts import slices

#: Phrases of licence notices, their labels and the edits permitted in a misspelt one.
PHRASES = (
    ("gnu general public license", "gpl", 3),
    ("apache license", "apache", 1),
    ("cc by", "cc-by", 0),
    ("mit license", "mit", 1),
)

#: Words of up to so many letters are too easily another word when one letter changes.
SHORT_WORD = 3

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Notice:
    """A phrase ready for searching: its pieces with their offsets, and the bounded-error pattern."""

    phrase: bytes
    label: str
    edits: int
    pieces: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern


def _notice(phrase: str, label: str, edits: int) -> Notice:
    whole = phrase.encode()
    cuts = [len(whole) * i // (edits + 1) for i in range(edits + 2)]
    pieces = tuple((a, whole[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
    first = whole.find(b" ") + 1
    fixed, free = (whole[:first], whole[first:]) if first <= SHORT_WORD + 1 else (b"", whole)
    pattern = regex.compile(rb"(?b)(?<= )%s(?:%s){e<=%d}(?= )" % (fixed, regex.escape(free, literal_spaces=True), edits))
    return Notice(whole, label, edits, pieces, pattern)


_NOTICES = tuple(_notice(*phrase) for phrase in PHRASES)


def places(text: bytes, piece: bytes) -> Iterator[int]:
    """All places of ``piece``, overlapping ones too."""
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def find_notices(text: str) -> tuple[int, list[tuple[int, int, str, int]]]:
    """The number of words in ``text``, and ``(first word, words, label, edits)`` of its notices."""
    words = text.encode().translate(_TO_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    found = []
    for notice in _NOTICES:
        starts = sorted({p - offset for offset, piece in notice.pieces for p in places(line, piece)})
        exact = [s for s in starts if s > 0 and line[s - 1 : s + len(notice.phrase) + 1] == b" " + notice.phrase + b" "]
        spans = [(s, s + len(notice.phrase), 0) for s in exact]
        covered = 0
        for start in starts if notice.edits else ():
            # Up to ``edits`` characters may be inserted or missing before the piece that was found.
            low = max(0, start - notice.edits - 1, covered - 1)
            window = line[low : start + len(notice.phrase) + notice.edits + 2]
            match = notice.pattern.search(window)
            if match:
                a, b = low + match.start(), low + match.end()
                if all(b <= s or a >= e for s, e, _ in spans):
                    spans.append((a, b, sum(match.fuzzy_counts)))
                    covered = b
        found += [(line.count(b" ", 0, a) - 1, line.count(b" ", a, b) + 1, notice.label, e) for a, b, e in spans]
    return len(words), sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("word", pa.int64()), ("words", pa.int64()), ("label", pa.string()), ("edits", pa.int64())]))
    for batch in slices(batches):
        rows = [find_notices(text or "") for text in batch.column("text").to_pylist()]
        notices = [[dict(zip(("word", "words", "label", "edits"), n, strict=True)) for n in found] for _, found in rows]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(np.array([n for n, _ in rows], np.int64)),
            "notices": pa.array(notices, kind),
        })


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices``: where licence phrases stand in each document.

    A notice has the index of its first ``word``, its number of ``words``, the licence's
    ``label`` and the ``edits`` between the text and the phrase (0: literal).

    - Null and empty texts have no words and no notices.
    - Literal phrases are all listed, overlapping ones too; a misspelt one only where no
      literal one of that licence stands.
    - Repeated rows give repeated results; an empty table gives none.
    - Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", "text").transform(
        in_batches, _scan, "doc_id long, n_words long, notices array<struct<word long, words long, label string, edits long>>"
    )


def license_labels(found: DataFrame) -> DataFrame:
    """Per document the places of literal phrases, labels with and without misspelt ones, and a score.

    The score is 1 for a literal phrase and falls with the edits of the best misspelt one; 0 means none.
    """
    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    literal = F.filter("notices", lambda n: n["edits"] == 0)
    starts = F.transform(literal, lambda n: n["word"])
    return found.select(
        "doc_id", "n_words",
        F.size(literal).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(literal).alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(1 / (1 + F.array_min(F.transform("notices", lambda n: n["edits"]))), F.lit(0.0)).alias("score"),
    )
