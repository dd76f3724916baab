import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from corpus_rows import documents, odd, prose

from trialflow.llm import phrases, vector_codes


def listed_collocations(rows, top):
    """Collocations of ``(lang, text)`` rows from full counts of all phrases."""
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        around = Counter()
        for phrase, a in count.items():
            if len(phrase) == 3 and a >= 10:
                for inner in (phrase[:2], phrase[1:]):
                    around[inner] = max(around[inner], a)
        ranked = []
        for phrase, a in count.items():
            if len(phrase) > 1 and a >= 10 and 100 * around[phrase] < 50 * a:
                parts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
                ranked.append((-score, -a, " ".join(phrase), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase, -a, left, right, totals[lang], -score))
    return sorted(found)


def test_collocations_equal_full_counts(spark, monkeypatch):
    texts = [prose(lang, 60, i) + ". New  York, NEW York\tCity; new york" for i in range(60) for lang in ("en", "de")]
    langs = ["en", None] * 60
    docs = documents(spark, texts, lang=langs)
    expected = listed_collocations(zip(langs, texts, strict=True), 40)
    assert len(expected) == 80
    assert sorted(map(tuple, phrases.collocations(docs, 40).collect())) == expected
    # Small tables burst often, and small tasks write out many runs.
    original = phrases._counted

    def small(*args):
        def run(batches):
            phrases._BURST_PHRASES, phrases._TASK_PHRASES, phrases._BLOCK_WORDS = 256, 700, 97
            yield from original(*args)(batches)

        return run

    monkeypatch.setattr(phrases, "_counted", small)
    assert sorted(map(tuple, phrases.collocations(docs, 40).collect())) == expected


def test_trie_counts_under_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "_BURST_PHRASES", 256)
    trie, expected, rng = phrases.PhraseTrie(3), Counter(), random.Random(3)
    taken = Counter()
    for _ in range(30):
        batch = [rng.choice((1, 2, 77)) << 42 | rng.randrange(40) << 21 | rng.randrange(30) for _ in range(500)]
        expected.update(batch)
        trie.add(*np.unique(np.array(batch), return_counts=True))
        if len(trie) > 900:
            taken.update(dict(zip(*(x.tolist() for x in trie.take_largest()), strict=True)))
    assert trie.subtrees and taken
    taken.update(dict(zip(*(x.tolist() for x in trie.content()), strict=True)))
    assert taken == expected


def test_collocations_of_odd_rows(spark):
    found = phrases.collocations(odd(spark), 5).collect()
    assert [(r.lang, r.phrase, r.a) for r in found] == [("en", "word word word", 29_998)]
    assert phrases.collocations(odd(spark).limit(0), 5).count() == 0


def plain_codes(points, entries, rounds):
    """Codes and errors by comparing every part with every entry."""
    parts = points.reshape(len(points), 8, -1)
    books = parts[:entries].copy()
    for turn in range(rounds + 1):
        distances = ((parts[:, None] - books[None]) ** 2).sum(-1)
        nearest = distances.argmin(1)
        if turn == rounds:
            return nearest, distances.min(1).sum(1), books.swapaxes(0, 1)
        for p in range(8):
            for k in range(len(books)):
                own = parts[nearest[:, p] == k, p]
                if len(own):
                    books[k, p] = own.sum(0) // len(own)


def test_codes_equal_plain_comparison(spark):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(400, 16)) + rng.integers(-3, 4, (400, 1)), 3)
    points[50:90] = points[50]
    rows = [(i, i % 3 or None, [float(x) for x in p]) for i, p in enumerate(points)]
    odd_rows = [(900, 1, None), (901, 1, [1.0, None] * 8), (902, 2, [math.nan] * 16), (903, 2, [-math.inf] * 16)]
    vectors = spark.createDataFrame(rows + odd_rows, "vec_id long, label int, vector array<double>")
    index, error, books = plain_codes(np.floor(points * 4096).astype(np.int64), 16, 6)
    found = {r.vec_id: r for r in vector_codes.code_digests(*vector_codes.fit_codes(vectors, 4096.0)).collect()}
    assert len(found) == 400
    labels = Counter()
    for (i, label, _), e in zip(rows, error.tolist(), strict=True):
        labels[label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    for i, label, _ in rows:
        expected = (i, "".join(f"{k:02x}" for k in index[i]), error[i], labels[label], digest)
        assert tuple(found[i]) == expected


def test_codes_of_few_short_and_huge_vectors(spark):
    schema = "vec_id long, label int, vector array<double>, code string, components int"
    rows = [(1, None, [1.0, 2.0], "x", 1), (1, None, [1.0, 2.0], "x", 1), (None, 5, [1e300] * 9, None, None), (2, 5, [], "", 0)]
    vectors = spark.createDataFrame(rows, schema)
    found = vector_codes.fit_codes(vectors, 1.0)[0].collect()
    assert len(found) == 4 and all(r.error == 0 for r in found)
    coded, books = vector_codes.fit_codes(vectors.limit(0), 1.0)
    assert vector_codes.code_digests(coded, books).count() == 0


def test_runs_write_a_first_word_once_for_many_phrases():
    counter = phrases.PhraseCounter(2)
    counter.ids = {f"w{i}": i for i in range(1000)}
    ids = np.arange(1000)
    counter.tries["en"] = phrases.PhraseTrie(2)
    counter.tries["en"].add(ids, ids + 1)
    rows = [row for batch in counter.spill(0) for row in batch.to_pylist()]
    assert len(rows) <= phrases._SPREAD and {(row["lang"], row["first"]) for row in rows} == {("en", "w0")}
    lines = [line for row in rows for line in row["others"].split("\n")]
    assert sorted(lines) == sorted(f"w{i} {i + 1}" for i in range(1000))
