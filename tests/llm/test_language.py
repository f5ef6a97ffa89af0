import random

from llm.language import UNKNOWN, fit, predict, predict_held_out

#: Words of three languages, enough to make up sentences for the test.
WORDS = {
    "en": "the house with those old windows stood where nothing ever changed through all winter nights",
    "es": "la casa de las ventanas viejas estaba donde nunca cambiaba nada durante todas aquellas noches",
    "de": "das haus mit den alten fenstern stand dort wo sich nichts jemals durch alle winternächte änderte",
}


def sentences(lang, n, rng):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentences(lang, rng.randint(6, 40), rng), lang, "x") for i, lang in enumerate([*WORDS] * 60)]
    rows += [(500, None, "en", "x"), (501, "", "en", "x"), (502, "12 + 3 = 15!", "es", "x"), (503, rows[0][1], None, "x")]
    rows += [(504, sentences("de", 50_000, rng), "de", "x"), rows[4], (None, rows[1][1], None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = predict_held_out(docs).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 for r in got)
    predicted = {r.doc_id: r.lang_pred for r in got}
    held_out = {r.doc_id for r in got if r.held_out}
    tried = [r for r in rows if r[0] in held_out and r[0] < 500]
    assert len(tried) > 20
    assert sum(predicted[r[0]] == r[2] for r in tried) >= 0.95 * len(tried)
    assert [predicted[i] for i in (500, 501, 502)] == [UNKNOWN] * 3
    assert (predicted[503], predicted[504], predicted[None]) == ("en", "de", "es")


def test_rejection_and_missing_languages(spark):
    rows = [(1, WORDS["en"], "en"), (2, WORDS["es"], "es"), (3, "ωκεανός ουρανός", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    far = predict(docs.select("doc_id", "text"), fit(docs), reject_below=0.5).collect()
    assert {r.doc_id: r.lang_pred for r in far} == {1: "en", 2: "es", 3: UNKNOWN}
    nothing = fit(docs.where("lang is null"))
    assert {r.lang_pred for r in predict(docs.select("doc_id", "text"), nothing).collect()} == {UNKNOWN}
    assert predict_held_out(docs.limit(0)).count() == 0


def test_language_of_many_equal_texts_is_learned(spark):
    rows = [(i, WORDS["es"], "es") for i in range(3000)] + [(5000 + i, WORDS["en"], "en") for i in range(50)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(model.languages) == {"en", "es"}
