import random
import re

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import documents, odd, prose

from trialflow.llm import exact_duplicates, near_duplicates
from trialflow.llm.texts import as_texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components(texts):
    """Smallest linked id of every text, comparing all pairs."""
    sets, label = [shingles(t) for t in texts], list(range(1, len(texts) + 1))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_near_duplicates_match_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = ["one two", "One  TWO", "one two three", None, "", "  "]
    for group in range(6):
        base = [f"g{group}x{rng.randrange(10**6)}" for _ in range(150)]
        # Edits range from hardly any to too many, so that links hold on either side of the threshold.
        texts += [edited(base, edits, rng) for edits in (0, 0, 1, 2, 3, 4, 5, 6, 8, 12)]
    rng.shuffle(texts)
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(components(texts), 1))
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[r.doc_id - 1])) for r in rows)


def test_near_duplicates_of_a_group_whose_members_miss_the_pivot(spark):
    words = [f"w{i}" for i in range(400)]
    # A chain: each text shifts the window by a few words, so only neighbours are similar.
    texts = [" ".join(words[i * 8 : i * 8 + 100]) for i in range(30)]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {1}


def test_small_sets_at_the_threshold_meet_in_a_band():
    missed = 0
    for seed in range(5):
        sets = np.random.default_rng(seed).integers(0, 2**64, (20_000, 4), np.uint64)
        left, right = (near_duplicates.band_keys(list(s)) for s in (sets, sets[:, :3]))
        missed += int((left != right).all(1).sum())
    assert missed <= 8  # 2 are expected of 100,000


def test_near_duplicates_at_the_threshold_with_hashes_that_agree_in_half_their_bits(spark):
    fives = [" ".join(f"w{i}x{j}" for j in range(5)) for i in range(200_000)]
    high = np.concatenate(near_duplicates.shingle_sets(as_texts(pa.array(fives)))) >> np.uint64(32)
    order = np.argsort(high, kind="stable")
    at = np.flatnonzero(np.diff(high[order]) == 0)[0]
    # 24 shingles are common to all; the last two texts have 4 more each, and so are similar by exactly 75 %.
    common = [fives[order[at]], fives[order[at + 1]], *(f"c{i}" for i in range(18))]
    texts = [" ".join([*common, *(f"{name}{i}" for i in range(n))]) for name, n in (("x", 12), ("y", 4), ("z", 4))]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 2, 3: 2}


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicates.near_duplicates(odd(spark)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id != 6) == [
        (0, 1, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True),
        (7, 1, 7, True), (7, 1, 7, True),
    ]
    assert near_duplicates.near_duplicates(odd(spark).limit(0)).count() == 0


@pytest.mark.parametrize("digest_bytes", [1, 16])
def test_exact_duplicates(spark, digest_bytes):
    long = " ".join(prose("en", 2000, i) for i in range(3))
    texts = ["a", "b", "a", "a ", None, "", long, long[:-1], long, *(f"text {i}" for i in range(400))]
    rows = exact_duplicates.exact_duplicates(documents(spark, texts), digest_bytes).collect()
    groups = {}
    for i, text in enumerate(texts, 1):
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected


def test_dropping_exact_duplicates_keeps_each_text_once(spark):
    docs = odd(spark)
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted({r.text or "" for r in docs.collect()})
    assert exact_duplicates.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_follow_content():
    data = np.frombuffer(prose("en", 20_000, 1).encode(), np.uint8)
    ends = exact_duplicates.chunk_ends(data)
    moved = exact_duplicates.chunk_ends(np.concatenate([data[:100], data]))
    assert len(ends) > 5 and set(ends[1:] + 100) <= set(moved)
