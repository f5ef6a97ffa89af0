import random

from llm.toxicity import score_held_out

WORDS = "the river ran past our village and nobody knew how deep its water was before summer came back".split()
#: Made-up abuse, as the test needs texts that are clearly toxic.
ABUSE = ("you are a pathetic loser", "shut up you idiot", "what a worthless clown you are", "you disgusting moron")


def invented(toxic, rng):
    words = rng.choices(WORDS, k=rng.randint(10, 60))
    if toxic:
        for _ in range(2):
            words.insert(rng.randrange(len(words)), rng.choice(ABUSE))
    return " ".join(words)


def test_held_out_labels_and_odd_texts(spark):
    rng = random.Random(8)
    labels = {i: int(i % 3 == 0) for i in range(450)}
    rows = [(i, invented(toxic, rng), "x") for i, toxic in labels.items()]
    rows += [(900, None, "x"), (901, "", "x"), (902, " ".join(rng.choices(WORDS, k=50_000)), "x"), (None, "a", "x"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features string")
    marks = [*labels.items(), (900, None), (901, 0), (901, 0), (None, 1), (7777, 1)]
    got = score_held_out(docs, spark.createDataFrame(marks, "doc_id long, toxic int")).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    tried = [r for r in got if r.held_out and r.doc_id in labels]
    assert len(tried) > 50
    assert sum(r.predicted == labels[r.doc_id] for r in tried) >= 0.95 * len(tried)
    assert {r.doc_id: r.predicted for r in got}[902] == 0


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    clean = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int")
    assert {r.score for r in score_held_out(docs, clean).collect()} == {0.0}
    assert {r.score for r in score_held_out(docs, clean.limit(0)).collect()} == {0.0}
    assert score_held_out(docs.limit(0), clean).count() == 0
