"""Collocations: phrases whose words stand together more often than their parts explain.

Phrases are counted level by level.  One can only be frequent if the two phrases it has without
its last and without its first word are, so each level counts only occurrences that pass a
fixed-size hash filter of the frequent phrases of the level before.  The filter errs only
towards counting more.

Within a task, phrases are sequences of word ids in a shallow trie with hash tables as leaves.  A
table that grows too large bursts: each word that begins many of its phrases gets a subtree of
its own.  When a task holds too many phrases, it writes out its largest subtrees as sorted runs.
The runs are shuffled by how their phrases begin, and merged there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialflow.llm.tables import in_batches, sized, stored
from trialflow.llm.texts import LOWER_ASCII, Texts, as_texts, mix, runs, slices, span_hashes

MOST_WORDS = 3
LEAST_COUNT = 10
#: A phrase is dropped if a longer one around it has at least this share of its occurrences.
COVERED_PERCENT = 50
SCORE_SCALE = 1_000_000

_ID_BITS = 21
_BLOCK_WORDS = (1 << _ID_BITS - 1) - MOST_WORDS
_BURST_PHRASES = 1 << 17
_TASK_PHRASES = 3 << 19
_RUN_ROWS = 1 << 16
_FILTER_BITS = 24
_SPREAD = 16
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Spaces and tabs separate words; punctuation and line ends separate pieces of text.
_KINDS = np.ones(256, np.uint8)
_KINDS[[9, 32]] = 0
_KINDS[[*b".,;:!?", 10, 11, 12, 13]] = 2


def _folded(hashes: np.ndarray, words: int) -> np.ndarray:
    """Filter positions of all runs of ``words`` consecutive words."""
    n = max(0, len(hashes) - words + 1)
    total = np.zeros(n, np.uint64)
    for i in range(words):
        total = mix(total * _STEP + hashes[i : i + n])
    return (total >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class PhraseTrie:
    """Counts of phrases of ``words`` word ids each, packed into one integer, first word highest."""

    def __init__(self, words: int):
        self.shift = _ID_BITS * (words - 1)
        self.words = words
        self.table: dict[int, int] = {}
        self.subtrees: dict[int, PhraseTrie] = {}
        self.limit = _BURST_PHRASES

    def __len__(self) -> int:
        return len(self.table) + sum(map(len, self.subtrees.values()))

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Adds counts of sorted distinct phrases."""
        rest = np.ones(len(phrases), bool)
        for word, subtree in self.subtrees.items():
            low, high = np.searchsorted(phrases, [word << self.shift, word + 1 << self.shift])
            if low < high:
                subtree.add(phrases[low:high] - (word << self.shift), counts[low:high])
                rest[low:high] = False
        table = self.table
        for phrase, count in zip(phrases[rest].tolist(), counts[rest].tolist(), strict=True):
            table[phrase] = table.get(phrase, 0) + count
        if self.words > 1 and len(table) > self.limit:
            self.burst()

    def burst(self) -> None:
        """Moves the phrases of each word that begins many of them into a subtree."""
        phrases, counts = self.sorted_table()
        first, at, size = np.unique(phrases >> self.shift, return_index=True, return_counts=True)
        self.table = {}
        for word, start, n in zip(first.tolist(), at.tolist(), size.tolist(), strict=True):
            if n > _BURST_PHRASES >> 7:
                self.subtrees[word] = PhraseTrie(self.words - 1)
        self.limit = len(phrases)
        self.add(phrases, counts)
        self.limit = max(_BURST_PHRASES, 2 * len(self.table))

    def sorted_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The phrases and counts of the node's own table."""
        phrases, counts = (np.fromiter(x, np.int64, len(self.table)) for x in (self.table.keys(), self.table.values()))
        order = np.argsort(phrases)
        return phrases[order], counts[order]

    def content(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases and counts of the trie."""
        found = [self.sorted_table()]
        for word, subtree in self.subtrees.items():
            phrases, counts = subtree.content()
            found.append((phrases + (word << self.shift), counts))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def take_largest(self) -> tuple[np.ndarray, np.ndarray]:
        """Removes and returns the largest subtree, or the node's own table if that is larger."""
        word = max(self.subtrees, key=lambda w: len(self.subtrees[w]), default=None)
        if word is None or len(self.subtrees[word]) < len(self.table):
            taken = self.sorted_table()
            self.table = {}
            return taken
        phrases, counts = self.subtrees.pop(word).content()
        return phrases + (word << self.shift), counts


@dataclass
class Words:
    """Consecutive words with the piece of text and the language that each belongs to."""

    words: pa.DictionaryArray
    piece: np.ndarray
    lang: np.ndarray


class PhraseCounter:
    """Phrase counts of one task, by language, with the words behind the ids."""

    def __init__(self, words: int):
        self.words = words
        self.ids: dict[str, int] = {}
        self.tries: dict[str, PhraseTrie] = {}

    def __len__(self) -> int:
        return sum(map(len, self.tries.values()))

    def add_block(self, block: Words, langs: list[str], known: np.ndarray | None) -> None:
        """Counts the phrases of a block that lie within a piece and whose shorter parts are ``known``."""
        at, n = block.words.indices.to_numpy(), len(block.piece) - self.words + 1
        chosen = block.piece[self.words - 1 :] == block.piece[:n]
        if known is not None:
            distinct = as_texts(block.words.dictionary)
            hashes = span_hashes(distinct.data, distinct.offsets[:-1], distinct.offsets[1:])[at]
            parts = known[_folded(hashes, self.words - 1)]
            chosen &= parts[1:] & parts[:-1]
        ids = np.array([self.ids.setdefault(word, len(self.ids)) for word in block.words.dictionary.to_pylist()], np.int64)[at]
        phrases = np.zeros(n, np.int64)
        for i in range(self.words):
            phrases = phrases << _ID_BITS | ids[i : i + n]
        phrases, lang = phrases[chosen], block.lang[:n][chosen]
        for code in np.unique(lang).tolist():
            trie = self.tries.setdefault(langs[code], PhraseTrie(self.words))
            trie.add(*np.unique(phrases[lang == code], return_counts=True))

    def spill(self, most: int) -> Iterator[pa.RecordBatch]:
        """Writes out the largest subtrees until at most ``most`` phrases are left."""
        names = None
        while len(self) > most:
            names = pa.array(self.ids, pa.string()) if names is None else names
            lang = max(self.tries, key=lambda key: len(self.tries[key]))
            yield from self.sorted_run(lang, names, *self.tries[lang].take_largest())

    def sorted_run(self, lang: str, names: pa.Array, phrases: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = [phrases >> _ID_BITS * i & (1 << _ID_BITS) - 1 for i in reversed(range(self.words))]
        first, *others = [names.take(pa.array(i)) for i in ids]
        others = pc.binary_join_element_wise(*others, " ") if others else pa.array([""] * len(first), pa.string())
        texts = as_texts(others)
        spread = (span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:]) % np.uint64(_SPREAD)).astype(np.int32)
        run = pa.record_batch({"first": first, "spread": spread, "others": others, "count": counts})
        run = run.sort_by([(name, "ascending") for name in ("first", "spread", "others")])
        for start in range(0, len(run), _RUN_ROWS):
            yield packed(lang, run.slice(start, _RUN_ROWS))


def packed(lang: str, run: pa.RecordBatch) -> pa.RecordBatch:
    """A sorted run with one row for each ``first`` and ``spread``; ``others`` has a line for each phrase, its count last.

    No word holds a space or a line end.
    """
    first, spread = run["first"], run["spread"].to_numpy()
    begins = np.ones(len(run), bool)
    begins[1:] = pc.not_equal(first[1:], first[:-1]).to_numpy(zero_copy_only=False) | (spread[1:] != spread[:-1])
    at = np.flatnonzero(begins)
    lines = pc.binary_join_element_wise(run["others"], run["count"].cast(pa.string()), " ")
    others = pc.binary_join(pa.ListArray.from_arrays(pa.array([*at, len(run)], pa.int32()), lines), "\n")
    return pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "first": first.take(at), "spread": spread[at], "others": others})


def word_blocks(batch: pa.RecordBatch, overlap: int) -> Iterator[Words]:
    """The lower-cased words of ``text``, in blocks that share ``overlap`` words with the next one."""
    texts = as_texts(batch.column("text"))
    data = LOWER_ASCII[texts.data]
    spans = runs(Texts(data, texts.offsets), _KINDS)
    doc = np.repeat(np.arange(len(texts)), np.diff(spans.first))
    breaks = _KINDS[data[spans.starts]] == 2
    piece, lang = (np.cumsum(breaks) + doc)[~breaks], batch.column("lang").indices.to_numpy()[doc[~breaks]]
    bounds = np.concatenate([[0], np.cumsum((spans.ends - spans.starts)[~breaks])]).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[_KINDS[data] == 1])]
    words = pa.Array.from_buffers(pa.large_string(), len(piece), buffers)
    for start in range(0, len(piece) - overlap, _BLOCK_WORDS):
        part = slice(start, start + _BLOCK_WORDS + overlap)
        yield Words(words[part].dictionary_encode(), piece[part], lang[part])


def _counted(words: int, known: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(words)
        for batch in slices(batches):
            langs = batch.column("lang").dictionary_encode()
            for block in word_blocks(batch.set_column(batch.schema.get_field_index("lang"), "lang", langs), words - 1):
                counter.add_block(block, langs.dictionary.to_pylist(), known)
                if len(counter.ids) > _BLOCK_WORDS:
                    yield from counter.spill(0)
                    counter = PhraseCounter(words)
                elif len(counter) > _TASK_PHRASES:
                    yield from counter.spill(_TASK_PHRASES // 2)
        yield from counter.spill(0)

    return run


def count_phrases(docs: DataFrame, words: int, known: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, count)`` of phrases of ``words`` words, those that ``known`` rules out left out.

    Runs are shuffled by language and first word, which is written once for its phrases of a run.
    Phrases that begin with the same word are dealt to several partitions, since one word may
    begin a large share of all phrases.
    """
    found = docs.transform(in_batches, _counted(words, known), "lang string, first string, spread int, others string")
    start = ["lang", "first", "spread"]
    count = F.substring_index("line", " ", -1)
    phrase = F.concat_ws(" ", "first", "others") if words > 1 else F.col("first")
    return (
        found.repartition(*start).select(*start, F.explode(F.split("others", "\n")).alias("line"))
        .select(*start, F.left("line", F.length("line") - F.length(count) - 1).alias("others"), count.cast("long").alias("count"))
        .groupBy(*start, "others").agg(F.sum("count").alias("count")).select("lang", phrase.alias("phrase"), "count")
    )


def phrase_filter(phrases: DataFrame, words: int) -> np.ndarray:
    """A table of ``2**_FILTER_BITS`` flags in which every one of the phrases is marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column("phrase"))
            spans = runs(texts, _KINDS)
            at = _folded(span_hashes(texts.data, spans.starts, spans.ends), words)[::words]
            yield pa.record_batch({"block": at >> 6, "mark": np.int64(1) << (at & 63)})

    marks = phrases.select("phrase").transform(in_batches, run, "block long, mark long", rows=50_000)
    blocks = marks.groupBy("block").agg(F.bit_or("mark").alias("marks")).toArrow()
    table = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    table[blocks["block"].to_numpy()] = blocks["marks"].to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` with the counts ``l`` and ``r`` of the two parts at their weakest cut, and its ``score``."""
    parts = F.split("phrase", " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(parts) - 1))).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(parts, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(parts, F.col("cut") + 1, F.size(parts)), " ").alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(sized(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(count))), ["lang", side])
    exact = [F.col(name).cast("decimal(16,0)") for name in "alr"]
    ratio = F.lit(SCORE_SCALE).cast("decimal(7,0)") * (exact[0] * exact[0])
    cuts = cuts.withColumn("over", ratio).withColumn("under", exact[1] * exact[2]).withColumn("score", F.expr("over div under"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def _covered(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, around)``: phrases inside longer ones, with the largest count of those."""
    parts = F.split("phrase", " ")
    longer = phrases.withColumn("parts", parts).where(F.size("parts") > 2)
    lengths = F.sequence(F.lit(2), F.size("parts") - 1)
    inside = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.size("parts") - n + 1), lambda i: F.array_join(F.slice("parts", i, n), " ")
    )))
    return longer.select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))


def collocations(docs: DataFrame, top: int) -> DataFrame:
    """The ``top`` collocations of every language of ``docs``, best first.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two
    parts, the number ``n`` of words in the language, and ``score``, which is
    ``floor(SCORE_SCALE * a * a / (l * r))`` at the cut where that is lowest.  Phrases have up to
    ``MOST_WORDS`` words within a piece of text and occur ``LEAST_COUNT`` times at least.

    - Null and empty texts have no words; a null language counts as ``und``.
    - Repeated rows count each time; an empty table gives an empty result.
    - Columns other than ``lang`` and ``text`` are ignored.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    level = stored(count_phrases(docs, 1), "phrase-words")
    totals = level.groupBy(F.col("lang").alias("total_lang")).agg(F.sum("count").alias("n"))
    levels = [level.where(F.col("count") >= LEAST_COUNT)]
    for words in range(2, MOST_WORDS + 1):
        found = count_phrases(docs, words, phrase_filter(levels[-1], words - 1)).where(F.col("count") >= LEAST_COUNT)
        levels.append(stored(found, f"phrases-of-{words}"))
    candidates = reduce(DataFrame.union, levels[1:]).withColumnRenamed("count", "a")
    best = _scored(candidates, reduce(DataFrame.union, levels[:-1])).join(_covered(candidates), ["lang", "phrase"], "left")
    best = best.where(F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a")))
    best = best.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD)))
    # One language may have most phrases: each slice of it is cut to the top before they meet.
    for keys in (["lang", "slice"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sized(totals), F.col("lang") == F.col("total_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
