from corpus_rows import ODD_TEXTS, documents, odd, prose

from trialflow.llm import toxicity

PLAIN = toxicity.ToxicityModel([], toxicity.WEIGHTS, toxicity.START)


def said(text, model=PLAIN):
    return [(text[a:b].strip(), what) for a, b, what in model.clauses(text)]


def test_clauses_and_what_they_say():
    # All insults and threats here are made up for the test.
    assert said("What an idiot! You are a loser. Fine.") == [("What an idiot", "i"), ("You are a loser", "p")]
    assert said("I will kill you; they kill time") == [("I will kill you", "t")]
    assert said("He is not an idiot. She said the idiot left") == [("He is not an idiot", "d"), ("She said the idiot left", "d")]
    assert said("not that it matters to them but idiot") == [("not that it matters to them but idiot", "i")]
    assert said("idiotic, xidiot and a river") == []
    assert PLAIN.score(PLAIN.clauses("You idiot")) > PLAIN.score(PLAIN.clauses("no idiot")) > PLAIN.score([])


def test_composed_machine_equals_its_parts_in_turn():
    first = toxicity.within(toxicity.NEGATION, {toxicity.INSULT: toxicity.DEFUSED}, 2)
    second = toxicity.within(toxicity.ADDRESSEE, {toxicity.INSULT: toxicity.PERSONAL}, 3)
    both = toxicity.composed(first, second)
    for number in range(6**5):
        word = [toxicity.SYMBOLS[number // 6**i % 6] for i in range(5)]
        outputs = []
        for machines in ([both], [first, second]):
            symbols = word
            for machine in machines:
                state, out = 0, []
                for symbol in symbols:
                    state, symbol = machine.step(state, symbol)
                    out.append(symbol)
                symbols = out
            outputs.append(symbols)
        assert outputs[0] == outputs[1]


def test_inflected_insults_are_learnt_from_labels(spark):
    # "blorg" is an invented insult that occurs with varied endings.
    ends = ["", "en", "heit", "ung"]
    texts = [prose("de", 50, i) + (f" blorg{ends[i % 4]} " if i % 5 == 0 else " ") + prose("de", 9, i + 999) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 5 == 0)) for i in range(400) if i % 4], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert model.stems == ["blorg"]
    scores = {r.doc_id: r.score for r in toxicity.find_toxic_clauses(docs, model).collect()}
    assert all((scores[i + 1] >= 0.3) == (i % 5 == 0) for i in range(400))


def test_odd_rows_and_missing_labels(spark):
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(odd(spark), none)
    rows = toxicity.find_toxic_clauses(odd(spark), model).collect()
    assert len(rows) == len(ODD_TEXTS) and len({r.score for r in rows}) == 1
    assert toxicity.find_toxic_clauses(odd(spark).limit(0), model).count() == 0
