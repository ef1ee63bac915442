from tests.llm.made_up import SCHEMA, docs
from tickweave.llm.toxicity import BROKEN, FEATURES, text_features, toxicity, without_toxic


def test_held_out_accuracy(spark, sf001):
    got = {r.doc_id: r for r in toxicity(spark, sf001).collect()}
    assert len(got) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [(r.predicted, labels[i]) for i, r in got.items() if r.held_out and i in labels]
    assert len(held) > 80 and sum(a == b for a, b in held) / len(held) > 0.93
    assert all(0 <= r.score <= 1 for r in got.values())


def test_insults_of_every_language_are_learned(spark):
    # Texts and insults made up for this test. Each language has insults of its own, with endings that vary.
    insults, plain = {"de": "schwachkopf", "es": "imbécilo", "fr": "crétinard", "en": "nincompoop"}, "abcdefghijklmnop"
    rows = []
    for i in range(2400):
        lang, toxic = list(insults)[i % 4], i // 4 % 6 == 0
        words = [f"{lang}{plain[(i * k + k) % 16]}{plain[(i + k) % 16]}" for k in range(1, 30)]
        words[9] = insults[lang] + plain[i % 7] * (i % 3) if toxic else words[9]
        rows.append((i, " ".join(words), lang, int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    left = {r.doc_id for r in without_toxic(df.drop("toxic"), df.selectExpr("doc_id", "toxic").filter("doc_id < 1600")).collect()}
    for lang in insults:
        new = [(i in left, toxic) for i, _, at, toxic in rows if at == lang and i >= 1600]
        assert sum(toxic and not kept for kept, toxic in new) >= 0.9 * sum(toxic for _, toxic in new)
        assert sum(kept and not toxic for kept, toxic in new) >= 0.98 * sum(not toxic for _, toxic in new)


def test_features():
    # Insults made up for this test.
    f = lambda t: dict(zip(FEATURES, text_features(t)))
    assert f("You are an idiot, really!")["you_near"] == 0.7 and f("The idiot left")["you_near"] == 0
    assert f("what an 1d10t, a m.o.r.o.n")["disguised"] == 2 and f("at 10am, e.g. here")["disguised"] == 0
    assert f(None) == f("") and f("")["insults"] == 0


def test_odd_rows_and_clashing_columns(spark):
    df, labels = docs(spark), spark.createDataFrame([(1, 1, 1), (2, 0, 0), (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    left = without_toxic(df, labels)
    assert left.columns == df.columns and left.count() == df.count()
    assert without_toxic(spark.createDataFrame([], SCHEMA), labels).collect() == []


def test_stage_drops_insults_and_keeps_the_rest(spark):
    # Sentences made up for this test.
    rows = [(i, f"well number {i} " + ("you stupid idiot" if i % 3 == 0 else "have a nice day"), "en", "s", 1) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, features int")
    labels = df.selectExpr("doc_id", "0 as quality", "if(doc_id % 3 = 0, 1, 0) as toxic").filter("doc_id < 400")
    assert {r.doc_id for r in without_toxic(df, labels).collect()} == {i for i in range(600) if i % 3}


def test_disguised_words_are_found_in_time_that_grows_with_the_text():
    # The disguised words are made up for this test.
    assert BROKEN.findall("an 1d10t, a m0r*n and st.u.pid in 2024 - 3rd") == ["1d10t", "m0r*n", "st.u.pid", "3rd"]
    assert BROKEN.findall("7" * 300_000 + " " + "a" * 300_000) == []
