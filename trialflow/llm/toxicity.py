"""Toxicity by a weighted finite-state grammar over the words of a clause.

An automaton of word beginnings gives some words a symbol: insult, harm, addressee, negation or
report.  Small transducers rewrite the symbols of a clause one after another.  Negation and
reported speech defuse insults and harm that follow, an addressee makes an insult personal, and
harm done to an addressee is a threat.  They are composed into one machine, whose output is
what a clause says.  A document is scored by its clauses, not by single words.

Insults are a short list for each language and the word beginnings that labelled documents show
to be toxic, so inflected forms count too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialflow.llm.near_duplicates import shingle_sets
from trialflow.llm.tables import cut, in_batches, matching
from trialflow.llm.texts import as_texts, slices

TRAINING_DOCUMENTS = 20_000
#: Learnt word beginnings: how many at most, how surely toxic, and their lengths.
LEARNT_STEMS = 1_000
LEAST_EVIDENCE = 30.0
LEAST_SHARE = 0.8
STEM_LETTERS = range(3, 13)

INSULT, HARM, ADDRESSEE, NEGATION, REPORT, OTHER = SYMBOLS = "ihynro"
PERSONAL, THREAT, DEFUSED = "ptd"

#: Whole words by language: English, German, French, Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum worthless pathetic disgusting imbecile "
    "idioten dummkopf arschloch abschaum imbécile connard salaud crétin idiota imbécil estúpido basura",
    HARM: "kill hurt destroy shoot stab strangle töten umbringen verprügeln tuer frapper détruire matar golpear destruir",
    ADDRESSEE: "you your you're yourself dich dir du euch ihr tu toi vous te ti usted ustedes tú",
    NEGATION: "not no never isn't aren't don't won't nobody nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says wrote called claimed quoted reported sagte schrieb nannte behauptete dit écrit appelé dijo escribió llamó",
}
#: How much each kind of clause speaks for toxicity before any label is seen, and how much all else does.
WEIGHTS = {INSULT: 2.0, PERSONAL: 3.0, THREAT: 3.0, DEFUSED: 0.5}
START = -3.0

_CLAUSE_END = re.compile(r"[.;:!?\n]")
_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")


@dataclass
class Transducer:
    """A deterministic machine: ``arcs[state, symbol]`` is the next state and the symbol put out.

    A missing arc puts out the symbol it read and goes to ``rest[state]``, or stays.  State 0 is the first.
    """

    arcs: dict[tuple[int, str], tuple[int, str]]
    rest: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol)) or (self.rest.get(state, state), symbol)


def composed(first: Transducer, second: Transducer) -> Transducer:
    """One machine that does what ``second`` does with the output of ``first``."""
    arcs, states, numbers = {}, [(0, 0)], {(0, 0): 0}
    for number, (left, right) in enumerate(states):
        for symbol in SYMBOLS:
            left_next, middle = first.step(left, symbol)
            right_next, out = second.step(right, middle)
            following = (left_next, right_next)
            if following not in numbers:
                numbers[following] = len(states)
                states.append(following)
            arcs[number, symbol] = (numbers[following], out)
    return Transducer(arcs)


def within(opener: str, changes: dict[str, str], words: int) -> Transducer:
    """Rewrites symbols by ``changes`` if they stand at most ``words`` words after ``opener``."""
    left = range(1, words + 1)
    arcs = {(state, opener): (words, opener) for state in range(words + 1)}
    arcs |= {(state, old): (state - 1, new) for state in left for old, new in changes.items()}
    return Transducer(arcs, {state: state - 1 for state in left})


def grammar() -> Transducer:
    """The composed machine of a clause."""
    negation = within(NEGATION, {INSULT: DEFUSED, HARM: DEFUSED}, 3)
    reported = Transducer({(0, REPORT): (1, REPORT), (1, INSULT): (1, DEFUSED), (1, HARM): (1, DEFUSED)})
    target = within(ADDRESSEE, {INSULT: PERSONAL}, 4)
    insult = within(INSULT, {ADDRESSEE: PERSONAL}, 2)
    threat = within(HARM, {ADDRESSEE: THREAT}, 3)
    return reduce(composed, [negation, reported, target, insult, threat])


@dataclass
class ToxicityModel:
    """Toxic word beginnings, a space marking the end of a word, and what each kind of clause weighs."""

    stems: list[str]
    weights: dict[str, float]
    start: float

    def __post_init__(self):
        self.machine = grammar()
        self.symbols = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.finder = ahocorasick.Automaton()
        self.beginnings = tuple(self.stems)
        for word in [*self.stems, *(w for w, s in self.symbols.items() if s in (INSULT, HARM))]:
            self.finder.add_word(word.strip(), len(word.strip()))
        self.finder.make_automaton()

    def __reduce__(self):
        return ToxicityModel, (self.stems, self.weights, self.start)

    def symbol(self, word: str) -> str:
        return self.symbols.get(word) or (INSULT if f"{word} ".startswith(self.beginnings) else OTHER)

    def clauses(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and output of the clauses that say something toxic, defused ones included."""
        lowered = text.lower()
        found, done = [], 0
        for last, length in self.finder.iter(lowered):
            first = last - length + 1
            if first < done or first and lowered[first - 1].isalpha():
                continue
            ends = [m.end() for m in _CLAUSE_END.finditer(lowered, done, first)]
            start = ends[-1] if ends else done
            after = _CLAUSE_END.search(lowered, last)
            done = after.start() if after else len(lowered)
            state, said = 0, ""
            for word in _WORD.finditer(lowered, start, done):
                state, out = self.machine.step(state, self.symbol(word[0]))
                if out in self.weights:
                    said += out
            if said:
                found.append((start, done, said))
        return found

    def features(self, clauses: list[tuple[int, int, str]]) -> list[float]:
        """For each kind, the logarithm of one more than its number."""
        counts = Counter("".join(said for _, _, said in clauses))
        return [math.log2(1 + counts[kind]) for kind in self.weights]

    def score(self, clauses: list[tuple[int, int, str]]) -> float:
        total = self.start + sum(w * x for w, x in zip(self.weights.values(), self.features(clauses), strict=True))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def _word_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each beginning of a word, the documents of either label that have such a word; the end of a word is a space."""
    counts = Counter(), Counter()
    for batch in slices(batches):
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = {word + " " for word in _WORD.findall((text or "").lower())}
            counts[toxic].update({word[:n] for word in words for n in STEM_LETTERS if n <= len(word)})
    stems = list(counts[0] | counts[1])
    yield pa.record_batch({"stem": pa.array(stems, pa.string()), **{
        name: pa.array([counts[toxic][s] for s in stems], pa.int64()) for toxic, name in enumerate(("clean", "toxic"))
    }})


def _first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest shingle hash of each text, which near copies mostly share."""
    for batch in slices(batches):
        least = [int(s[0].view(np.int64)) if len(s) else None for s in shingle_sets(as_texts(batch.column("text")))]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "least": pa.array(least, pa.int64())})


def _evidence(toxic: Column, clean: Column, toxic_all: int, clean_all: int) -> Column:
    """Twice the log likelihood ratio of a word that is found more often in toxic documents."""
    found, share = toxic + clean, toxic_all / (toxic_all + clean_all)
    parts = [F.when(x > 0, x * F.log(x / (found * expected))).otherwise(0.0) for x, expected in ((toxic, share), (clean, 1 - share))]
    return 2 * (parts[0] + parts[1])


def _distinct_stems(rows: list) -> list[str]:
    """The strongest word beginnings, without those that only shorten or lengthen a stronger one."""
    chosen: list[str] = []
    for row in sorted(rows, key=lambda r: (-r.evidence, -len(r.stem), r.stem)):
        if not any(row.stem.startswith(c) or c.startswith(row.stem) for c in chosen):
            chosen.append(row.stem)
    return sorted(chosen)


def fit_weights(features: np.ndarray, labels: np.ndarray, model: ToxicityModel) -> ToxicityModel:
    """Logistic weights near those of ``model``, by Newton's method."""
    prior = np.array([model.start, *model.weights.values()])
    x, weights = np.column_stack([np.ones(len(features)), features]), prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (labels - p) - (weights - prior)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior)), slope)
    return ToxicityModel(model.stems, dict(zip(model.weights, weights[1:].tolist(), strict=True)), float(weights[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from the ``toxic`` values (0 or 1) that ``labels`` gives for some ``doc_id`` of ``docs``.

    It is learnt from about ``most`` labelled documents, chosen by a hash of their ids, of which
    near copies mostly count once.  Rows of ``labels`` without id or label are ignored, and of
    several labels of one document the highest counts.  Without labelled documents the listed
    words and weights remain.
    """
    usable = cut(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, most / max(1, usable.count()))
    chosen = usable.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= share)
    texts = matching(docs.select("doc_id", "text"), chosen, doc_id=docs["doc_id"])
    least = texts.transform(in_batches, _first_shingles, "doc_id long, least long")
    once = cut(least.groupBy("least").agg(F.min("doc_id").alias("doc_id")).join(chosen, "doc_id").select("doc_id", "toxic"))
    texts = texts.join(F.broadcast(once), "doc_id")

    totals = {row.toxic: row["count"] for row in once.groupBy("toxic").count().collect()}
    model = ToxicityModel([], WEIGHTS, START)
    if not totals:
        return model
    stems = texts.transform(in_batches, _word_starts, "stem string, clean long, toxic long")
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    evidence = _evidence(F.col("toxic"), F.col("clean"), totals.get(1, 0), totals.get(0, 0))
    stems = stems.where(F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean"))).withColumn("evidence", evidence)
    rows = stems.where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem")
    model = ToxicityModel(_distinct_stems(rows.limit(LEARNT_STEMS).collect()), WEIGHTS, START)
    scored = find_toxic_clauses(docs.join(F.broadcast(once.drop("toxic")), "doc_id"), model).join(once, "doc_id").orderBy("doc_id")
    rows = scored.select("clauses", "toxic").collect()
    return fit_weights(np.array([model.features(row.clauses) for row in rows]), np.array([row.toxic for row in rows]), model)


def find_toxic_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the toxic ``clauses`` of every document.

    ``score``, from 0 to 1, is how likely the document is toxic.  A clause has its ``start`` and
    ``end`` in the lower-cased text and what it ``says``: one letter for each insult (``i``),
    personal insult (``p``), threat (``t``) or negated or reported one (``d``).

    - Null and empty texts get the score of a document without toxic clauses.
    - Repeated rows give repeated results; an empty table gives none.
    - Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.clauses(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "score": pa.array(map(shared.value.score, found), pa.float64()),
                "clauses": pa.array(
                    [[dict(zip(("start", "end", "says"), clause, strict=True)) for clause in clauses] for clauses in found],
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "says": pa.string()})),
                ),
            })

    return docs.select("doc_id", "text").transform(
        in_batches, run, "doc_id long, score double, clauses array<struct<start: long, end: long, says: string>>"
    )
