"""Secrets in documents: keyword prefilter, anchored patterns, checksums.

One Aho-Corasick pass over a text finds the keywords that credentials start with.  The
patterns run only where a keyword was found, anchored there.  Access tokens that carry a
CRC-32 of themselves are reported only if it is right, which rules out look-alikes.
Long runs of hexadecimal digits have no keyword; they are located from the byte classes of
whole batches.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import in_batches
from trialflow.llm.texts import as_texts, runs, slices

#: Kinds of findings in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]

MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

#: Names that a secret is assigned to, in either case.
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of access tokens whose last six characters encode a checksum of the rest.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_HEX_KINDS = np.zeros(256, np.uint8)
_HEX_KINDS[[*range(48, 58), *range(97, 103)]] = 1

Finding = tuple[int, int, int]


def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for name in ASSIGNED_NAMES:
        for letters in product(*[{c, c.upper()} for c in name]):
            found.add_word("".join(letters), (0, len(name)))
    found.add_word("AKIA", (1, 4))
    for prefix in CHECKED_PREFIXES:
        found.add_word(prefix, (3, len(prefix)))
    found.make_automaton()
    return found


_KEYWORDS = _keywords()


def checksum(body: str) -> str:
    """The six base-62 digits of a token body's CRC-32."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def keyword_findings(text: str) -> list[Finding]:
    """``(start, kind, end)`` of the assigned, access and checked secrets in ``text``.

    A match that is too short still covers its characters: no later match of its kind starts there.
    """
    hits = sorted({(end + 1 - size, kind) for end, (kind, size) in _KEYWORDS.iter(text)})
    covered, found = [0] * len(KINDS), []
    for start, kind in hits:
        if start < covered[kind]:
            continue
        match = (_ASSIGN, _ACCESS, None, _CHECKED)[kind].match(text, start)
        if not match:
            continue
        covered[kind] = match.end()
        if (
            kind == 0 and len(match[2]) >= MIN_VALUE
            or kind == 1 and match.end() - start >= MIN_ACCESS
            or kind == 3 and checksum(match[1]) == match[2]
        ):
            found.append((start, kind, match.end()))
    return found


def _hex_findings(batch: pa.RecordBatch) -> list[list[Finding]]:
    """Long runs of hexadecimal digits in each text, in code points."""
    texts = as_texts(batch.column("text"))
    spans = runs(texts, _HEX_KINDS)
    long = np.flatnonzero(spans.ends - spans.starts >= MIN_HEX)
    found: list[list[Finding]] = [[] for _ in range(len(texts))]
    last, at, start = -1, 0, 0
    for i, doc in zip(long, np.searchsorted(texts.offsets, spans.starts[long], "right") - 1, strict=True):
        if doc != last:
            last, at, start = doc, texts.offsets[doc], 0
        # Code points are counted on from the run before, so a text is read once.
        start += int(np.count_nonzero(texts.data[at : spans.starts[i]] & 0xC0 != 0x80))
        at = spans.starts[i]
        found[doc].append((start, 2, start + int(spans.ends[i] - spans.starts[i])))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finding = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in slices(batches):
        texts = batch.column("text").to_pylist()
        rows = [
            [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(keyword_findings(t or "") + h)]
            for t, h in zip(texts, _hex_findings(batch), strict=True)
        ]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "secrets": pa.array(rows, pa.list_(finding))})


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` in code points, end exclusive.

    Kinds: ``assign`` (a value assigned to a telling name), ``access`` (access key ids), ``hex``
    (long hexadecimal runs) and ``checked`` (access tokens with a valid checksum of their own).

    - Null and empty texts have an empty array; so have texts without a finding.
    - Findings of one kind never overlap, those of different kinds may.
    - Repeated rows give repeated results; an empty table gives none.
    - Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", "text").transform(
        in_batches, _scan, "doc_id long, secrets array<struct<kind string, start long, end long>>"
    )


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts of each pattern kind, a digest of their places, and all places as text."""
    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [number(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
