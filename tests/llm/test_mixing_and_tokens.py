import os
import random

import pytest
import tiktoken
from corpus_rows import ODD_TEXTS, documents, odd, prose

from trialflow.llm import byte_pairs, mixing


def shared_out(sizes, weights, limit):
    """Targets by resharing the excess until no source is above its limit."""
    targets, open_ones, left = {}, set(sizes), sum(sizes.values())
    while open_ones:
        level = left / sum(weights[s] for s in open_ones)
        full = {s for s in open_ones if level * weights[s] > limit * sizes[s]}
        for s in full or open_ones:
            targets[s] = limit * sizes[s] if full else level * weights[s]
            left -= targets[s] if full else 0
        open_ones -= full or open_ones
    return targets


def test_mix_meets_targets_within_a_document(spark):
    rng = random.Random(1)
    amounts = {"a": 400, "b": 60, "c": 3, "d": 80, None: 90}
    sources = [s for s, n in amounts.items() for _ in range(n)]
    texts = [prose("en", rng.choice([0, 3, 5, 8, 20, 50]), i) for i in range(len(sources))]
    docs = documents(spark, texts, source=sources)
    rows = mixing.words_taken(mixing.document_copies(docs)).collect()
    sizes = {s: sum(len(t.split()) for t, x in zip(texts, sources, strict=True) if x == s) for s in amounts}
    expected = shared_out(sizes, dict(zip(amounts, (1, 2, 3, 1, 2), strict=True)), 3)
    taken = dict.fromkeys(amounts, 0)
    for r in rows:
        source = sources[r.doc_id - 1]
        taken[source] += r.taken
        assert r.taken <= 3 * r.size and r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
    assert all(abs(taken[s] - expected[s]) <= 50 for s in amounts)
    assert sorted(rows) == sorted(mixing.words_taken(mixing.document_copies(docs.repartition(5))).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


@pytest.mark.parametrize("long, short, weights", [
    (30_000, 160, (4, 5)),  # what rounding the long text adds or leaves out is spread over the short ones
    (15_000, 20, (2, 3)),  # the short texts reach one of the targets only without the long one
])
def test_mix_meets_targets_beside_a_very_long_document(spark, long, short, weights):
    rng = random.Random(4)
    counts = [long, *(rng.randrange(50, 600) for _ in range(short))] * 2
    texts, sources = ["w " * n for n in counts], [s for s in "ab" for _ in range(short + 1)]
    rows = mixing.document_copies(documents(spark, texts, source=sources), weights).collect()
    for source in "ab":
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) < 50
        assert all(0 <= r.copies <= 3 for r in mine)


def test_mix_of_odd_rows(spark):
    rows = mixing.document_copies(odd(spark)).collect()
    assert len(rows) == len(ODD_TEXTS) and {r.copies for r in rows if r.size == 0} == {1}
    assert mixing.document_copies(odd(spark).limit(0)).count() == 0
    assert mixing.document_copies(documents(spark, [None, ""])).count() == 2


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_those_of_tiktoken_and_decode_to_the_text(spark, rank_file):
    texts = [
        *ODD_TEXTS, "  two  spaces \n\n and\tlines  ", "don't we'll 'S ½² x_y", "   a   b", "🙂🙂 naïve", "a \n b",
        *(prose(lang, 200, 5).title() for lang in ("en", "de", "fr")),
        "".join(random.Random(2).choices("ab é\n.'1日", k=3000)),
    ]
    rows = {r.doc_id: r for r in byte_pairs.encode_documents(documents(spark, texts), rank_file).collect()}
    with open(rank_file, "rb") as file:
        ranks = byte_pairs.BytePairs(file.read()).ranks
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, text in enumerate(texts, 1):
        assert rows[i].ids == known.encode_ordinary(text or ""), text[:40]
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert byte_pairs.encode_documents(odd(spark).limit(0), rank_file).count() == 0


def test_perfect_hash_is_minimal():
    keys = [f"key {i}".encode() for i in range(3000)]
    table = byte_pairs.PerfectHash(keys)
    assert table.positions(keys).tolist() == list(range(3000)) and sorted(table.slots) == list(range(3000))


def test_mixing_keeps_columns_named_like_its_own(spark):
    rows = [(1, "a b c", "x", 9, "p"), (2, "a b", "y", 8, "q"), (3, None, None, 7, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, col int, taken string")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)
