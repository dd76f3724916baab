import corpus_pipeline
from corpus_rows import WORDS, documents, odd, prose


def test_pipeline_applies_every_decision(spark, scratch):
    langs = [lang for lang in WORDS for _ in range(20)]
    texts = [prose(lang, 60, i) for i, lang in enumerate(langs)]
    extra = ["123 !!!", texts[0], texts[1] + " end", None]
    docs = documents(spark, texts + extra, lang=langs + [None] * 4, source=["a", "b"] * 32)
    docs.write.parquet(f"{scratch}/documents.parquet")
    before_mixing = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        before_mixing = stage(spark, before_mixing, scratch)
    # 61 and 64 have no language, 1 is an exact copy of 62, and 63 nearly one of 2.
    assert {r.doc_id for r in before_mixing.collect()} == set(range(2, 63)) - {61}
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert rows and {r.doc_id for r in rows} <= set(range(2, 63)) - {61}
    assert all(r.n_tokens == len(r.ids) for r in rows)


def test_stages_return_the_columns_of_documents(spark):
    docs = odd(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0
