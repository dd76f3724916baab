"""Small invented corpora for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = {
    "en": "the river and its old bridge were seen by many people who walked there with their children".split(),
    "de": "der fluss und die alte brücke wurden von vielen leuten gesehen die dort mit ihren kindern gingen".split(),
    "fr": "la rivière et son vieux pont étaient vus par beaucoup de gens qui marchaient là avec leurs enfants".split(),
}


def prose(lang: str, n: int, seed: int) -> str:
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=n))


def documents(spark, texts, **columns):
    """A documents table of the given texts; ids count from 1 unless given."""
    rows = []
    for i, text in enumerate(texts):
        row = {"doc_id": i + 1, "lang": "en", "source": "a", "n_chars": len(text or "")}
        rows.append((row | {name: values[i] for name, values in columns.items()}) | {"text": text})
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return spark.createDataFrame([[row[name] for name in names] for row in rows], SCHEMA)


ODD_TEXTS = [None, "", "   \n\t", "!!! ... 123", "日本語 und ÄÖ \x00", "word " * 30_000, "same text", "same text"]


def odd(spark):
    """Null, empty, blank, letterless, non-Latin, very long and repeated texts, with null ids, sources and languages."""
    return documents(
        spark, ODD_TEXTS, doc_id=[1, 2, 3, 4, None, 6, 7, 7], lang=[None, "en", "en", None, "de", "en", "en", "en"],
        source=[None, "a", "a", "b", None, "b", "a", "a"],
    )
