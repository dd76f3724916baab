"""Language identification of documents, also of mixed ones.

Words are scored for each language by the byte trigrams they hold.  The script of a word
(the Unicode range of its first letter) first narrows the candidates to languages seen in
that script.  A Viterbi pass with a penalty for every change of language then labels all
words of a document at once, so single foreign-looking words don't break a passage and real
changes of language show up as spans.  A document's language is the one of most of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import cut, in_batches
from trialflow.llm.texts import Spans, Texts, as_texts, runs, slices

UNDETERMINED = "und"
FEATURE_BITS = 16
SWITCH_PENALTY = 10.0
RARE_SCRIPT = 0.001
TRAINING_DOCUMENTS = 20_000
_SLICE_BYTES = 4 << 20
_SCORED_BYTES = 1 << 17

#: First code points of letter ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic and other South Asian
#: scripts, Thai, Lao and Tibetan, Georgian, Hangul letters, further scripts, kana, Han, Hangul syllables, the rest.
SCRIPT_STARTS = np.array([
    0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x3040, 0x3100, 0xAC00, 0xD7B0,
])

_LETTER_KINDS = np.zeros(256, np.uint8)
_LETTER_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass
class LanguageModel:
    """Languages, log-likelihoods of trigrams (rows) in them (columns), and the scripts they use."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def _words(column: pa.Array) -> tuple[Texts, Spans]:
    texts = as_texts(pc.utf8_lower(column))
    return texts, runs(texts, _LETTER_KINDS)


def _trigrams(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Feature numbers of the trigrams around the bytes ``start`` to ``end``; what is no letter counts as 0."""
    low, high = max(0, start - 1), min(len(data), end + 1)
    around = np.zeros(end - start + 2, np.uint32)
    part = data[low:high]
    around[low - start + 1 : high - start + 1] = part * _LETTER_KINDS[part]
    trigrams = around[:-2] << np.uint32(16) | around[1:-1] << np.uint32(8) | around[2:]
    return (trigrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of the letter range in which each word's first code point lies."""
    four = np.zeros((4, len(starts)), np.int64)
    for i in range(4):
        inside = starts + i < len(data)
        four[i, inside] = data[starts[inside] + i]
    a, b, c, d = four[0], four[1] & 63, four[2] & 63, four[3] & 63
    code = np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c],
                     (a & 7) << 18 | b << 12 | c << 6 | d)
    return np.searchsorted(SCRIPT_STARTS, code, "right") - 1


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = (1 << FEATURE_BITS) + len(SCRIPT_STARTS)
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        texts, words = _words(batch.column("text"))
        letters = _LETTER_KINDS[texts.data] == 1
        trigrams = _trigrams(texts.data, 0, len(texts.data))
        scripts = _scripts(texts.data, words.starts) + (1 << FEATURE_BITS)
        for i, lang in enumerate(batch.column("lang").to_pylist()):
            a, b = texts.offsets[i : i + 2]
            found = np.concatenate([trigrams[a:b][letters[a:b]], scripts[words.first[i] : words.first[i + 1]]])
            counts[lang] = counts.get(lang, 0) + np.bincount(found.astype(np.int64), minlength=size)
    for lang, row in counts.items():
        some = np.flatnonzero(row)
        yield pa.record_batch({
            "lang": pa.array([lang] * len(some), pa.string()), "feature": pa.array(some), "n": pa.array(row[some])
        })


def learn_languages(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """A model learnt from the ``lang`` values of ``docs``, rows without one being ignored.

    Of each language about ``most`` documents are used, chosen by a hash of their ids, and all if it
    has no more, so rare languages are learnt too; what reaches the driver is one count per
    language and feature.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = labelled.groupBy("lang").agg((F.lit(most) / F.count("*")).alias("share"))
    sample = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    ).select("text", "lang")
    counts = sample.transform(in_batches, _feature_counts, "lang string, feature long, n long")
    rows = cut(counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros(((1 << FEATURE_BITS) + len(SCRIPT_STARTS), len(languages)))
    table[rows["feature"], [languages.index(x) for x in rows["lang"]]] = rows["n"]
    trigrams, scripts = table[: 1 << FEATURE_BITS] + 0.5, table[1 << FEATURE_BITS :]
    weights = np.log(trigrams / trigrams.sum(0)).astype(np.float32)
    used = scripts > RARE_SCRIPT * np.maximum(scripts.sum(0), 1)
    return LanguageModel(languages, weights, used | ~used.any(1, keepdims=True))


def word_scores(texts: Texts, words: Spans, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language, far lower where its script is not used."""
    scores = np.empty((len(words.starts), len(model.languages)), np.float32)
    at = 0
    while at < len(scores):
        origin = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, origin + _SCORED_BYTES, "right")))
        gathered = model.weights[_trigrams(texts.data, origin, words.ends[to - 1])]
        gathered[_LETTER_KINDS[texts.data[origin : words.ends[to - 1]]] == 0] = 0
        found = np.add.reduceat(gathered, words.starts[at:to] - origin, axis=0)
        unused = ~model.scripts[_scripts(texts.data, words.starts[at:to])]
        scores[at:to] = found - found.max(1, keepdims=True) - np.float32(1000) * unused
        at = to
    return scores


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word on each document's best path; all documents advance together.

    The words of document ``i`` are ``first[i]:first[i + 1]``.
    """
    path = np.zeros(len(scores), np.int64)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    if not len(scores):
        return path
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int64)
    total = np.zeros((len(starts), scores.shape[1]), np.float64)
    for step, n in enumerate(active.tolist()):
        at = starts[:n] + step
        here = total[:n]
        best = here.argmax(1)
        other = here[np.arange(n), best][:, None] - penalty * (step > 0)
        source[at] = best
        switched[at] = other > here
        total[:n] = np.maximum(here, other) + scores[at]
    state = total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], source[at], state[:n])
    return path


def _labelled(batch: pa.RecordBatch, model: LanguageModel) -> tuple[list[str], list[float], list[list[dict]]]:
    """Language, share of the letters and spans of each text in a batch."""
    n = len(model.languages)
    texts, words = _words(batch.column("text"))
    langs, shares, spans = [], [], []
    path = best_path(word_scores(texts, words, model), words.first) if n else np.zeros(len(words.starts), int)
    for i, text in enumerate(batch.column("text")):
        a, b = words.first[i : i + 2]
        starts = words.starts[a:b]
        if not n or a == b or texts.data[starts].min() >= 128 and not any(map(str.isalpha, text.as_py())):
            langs.append(UNDETERMINED)
            shares.append(0.0)
            spans.append([])
            continue
        amount = np.bincount(path[a:b], words.ends[a:b] - starts, n)
        langs.append(model.languages[int(amount.argmax())])
        shares.append(float(amount.max() / amount.sum()))
        at = np.flatnonzero(np.diff(path[a:b], prepend=-1))
        spans.append([
            {"lang": model.languages[path[a + w]], "word": w, "words": m}
            for w, m in zip(at.tolist(), np.diff(at, append=b - a).tolist(), strict=True)
        ])
    return langs, shares, spans


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document and its spans.

    Returns ``doc_id``, ``lang_pred`` (a language of the model), ``score`` (that language's share of
    the letters, 0 to 1) and ``spans``, an array of ``(lang, word, words)`` that covers all words.

    - Null and empty texts and texts without a letter are ``und`` with score 0 and no spans; so is
      every text if the model knows no language.
    - If two languages cover equal shares, the first in alphabetical order is returned.
    - Repeated rows give repeated results; an empty table gives none.
    - Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("word", pa.int64()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_SLICE_BYTES):
            langs, shares, spans = _labelled(batch, shared.value)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(langs, pa.string()),
                "score": pa.array(shares, pa.float64()), "spans": pa.array(spans, pa.list_(span)),
            })

    return docs.select("doc_id", "text").transform(
        in_batches, run, "doc_id long, lang_pred string, score double, spans array<struct<lang string, word long, words long>>"
    )


def drop_undetermined(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_SLICE_BYTES):
            yield batch.filter(pa.array([lang != UNDETERMINED for lang in _labelled(batch, shared.value)[0]]))

    return docs.transform(in_batches, run, docs.schema)
